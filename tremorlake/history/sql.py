"""DuckDB reference SQL for the expected results of the history loads and reports.

Fingerprint values are implementation-specific, so the `VERSIONS_AFTER_*` queries omit `hash_value`.
"""

from __future__ import annotations

from tremorlake.functions.sql import (
    EVENT_COLUMNS_SQL,
    LOAD_TIME,
    AS_OF_TIMESTAMP,
    TODAY,
    content,
    listed,
)
from tremorlake.plans.sql import (
    LAST_EVENT_TIME,
    PENDING_WINDOWS,
    PLAN_BACKFILL_WINDOWS,
    REQUESTED_RANGES,
)
from tremorlake.schema import CONTENT_COLUMNS
from tremorlake.sources.sql import FLATTEN_CATALOG

_EVENT_TIME = "epoch_ms(properties_time)"
_END = "coalesce({}.valid_to, 'infinity'::timestamp)"


def versions_after_batch_sql(
    batch_sql: str, history_table: str = "quake_history"
) -> str:
    """Build a query for the history after applying one batch.

    `batch_sql` must select the event columns and `loaded_at`, which must be constant within an id.
    """
    return f"""
    with batch as ({batch_sql}),
    judged as (
        select h.*, case when h.is_valid then (
            select max(b.loaded_at) from batch b where b.id = h.id and {content("b")} is distinct from {content("h")}
        ) end as closed_at
        from {history_table} h
    ),
    kept as (
        select {EVENT_COLUMNS_SQL}, is_valid and closed_at is null as is_valid, valid_from,
            coalesce(closed_at, valid_to) as valid_to
        from judged
    )
    select * from kept
    union all
    select {EVENT_COLUMNS_SQL}, true, loaded_at, null from batch where id not in (select id from kept where is_valid)
    """


VERSIONS_AFTER_ONE_BATCH = versions_after_batch_sql(
    f"select {EVENT_COLUMNS_SQL}, {LOAD_TIME} as loaded_at from staged_rows"
)

VERSIONS_AFTER_CATCH_UP = versions_after_batch_sql(f"""
select *, {LOAD_TIME} as loaded_at from ({FLATTEN_CATALOG})
where {_EVENT_TIME} >= {LAST_EVENT_TIME}::date and {_EVENT_TIME} < {TODAY}
""")

VERSIONS_AFTER_RESUMING = versions_after_batch_sql(f"""
select e.*, {LOAD_TIME} as loaded_at
from ({FLATTEN_CATALOG}) e join ({PENDING_WINDOWS}) on {_EVENT_TIME} >= window_start and {_EVENT_TIME} < window_end
""")

VERSIONS_AFTER_RELOADING = versions_after_batch_sql(f"""
select e.*, min(requested_at) as loaded_at
from ({FLATTEN_CATALOG}) e join ({REQUESTED_RANGES}) on {_EVENT_TIME} >= range_start and {_EVENT_TIME} < range_end
group by all
""")

VERSIONS_AFTER_REPAIR = f"""
select {EVENT_COLUMNS_SQL}, is_valid and not is_gone as is_valid, valid_from, if(is_gone, {LOAD_TIME}, valid_to) as valid_to
from (
    select *, is_valid and id not in (select id from quake_catalog) as is_gone
    from ({versions_after_batch_sql(f"select *, {LOAD_TIME} as loaded_at from ({FLATTEN_CATALOG})")})
)
"""

VERSIONS_AFTER_BACKFILL = f"""
select e.*, true as is_valid, {LOAD_TIME} as valid_from, null::timestamp as valid_to, path
from ({FLATTEN_CATALOG}) e
join ({PLAN_BACKFILL_WINDOWS}) on row_limit = 20000 and {_EVENT_TIME} >= window_start and {_EVENT_TIME} < window_end
"""

FIRST_ROWS_WITH_SAME_CONTENT = f"""
select row_id, id, min(row_id) over (partition by {content("s")}) as first_row_id from staged_rows s
"""

CLASSIFY_STAGED_ROWS = f"""
select s.row_id, s.loaded_at, s.id,
    case
        when count(h.id) = 0 then 'new'
        when not bool_or(h.is_valid) then 'reopened'
        when bool_or(h.is_valid and {content("h")} is distinct from {content("s")}) then 'changed'
        else 'unchanged' end as outcome,
    coalesce(bool_or(h.is_valid and s.properties_updated < h.properties_updated), false) as is_stale
from staged_rows s left join quake_history h on h.id = s.id
group by s.row_id, s.loaded_at, s.id
"""

RECONCILE_WITH_CATALOG = f"""
select coalesce(c.id, h.id) as id,
    case
        when count(h.id) = 0 then 'missing'
        when count(c.id) = 0 then 'withdrawn'
        when bool_or({content("h")} is distinct from {content("c")}) then 'outdated' end as finding,
    max(c.properties_updated) as source_updated, max(h.properties_updated) as stored_updated
from ({FLATTEN_CATALOG}) c full join (select * from quake_history where is_valid) h on h.id = c.id
group by 1 having finding is not null
"""

CURRENT_AT_LOOK_BACK = f"""
select * from quake_history where valid_from <= {AS_OF_TIMESTAMP} and (valid_to is null or valid_to > {AS_OF_TIMESTAMP})
"""

HISTORY_AS_OF = f"select {EVENT_COLUMNS_SQL}, valid_from, valid_to is not null as closed_since from ({CURRENT_AT_LOOK_BACK})"

_COLUMN_CHANGES = """
select '{0}' as column_name, count(*) as n_changed,
    count(*) filter (a.{0} is null) as n_filled, count(*) filter (b.{0} is null) as n_cleared,
    count(*) filter (a.properties_updated is not distinct from b.properties_updated) as n_silent
from numbered a join numbered b on b.id = a.id and b.n = a.n + 1 where a.{0} is distinct from b.{0}
"""

REVISED_COLUMNS = f"""
with numbered as (
    select *, row_number() over (partition by id order by valid_from, hash_value) as n
    from (select distinct * from quake_history)
)
{" union all ".join(map(_COLUMN_CHANGES.format, CONTENT_COLUMNS))}
"""

FIRST_VERSIONS = """
select * from quake_history qualify row_number() over (partition by id order by valid_from, hash_value) = 1
"""
LAST_VALID_VERSIONS = """
select * from quake_history where is_valid
qualify row_number() over (partition by id order by valid_from desc, hash_value desc) = 1
"""

MAGNITUDE_REVISIONS = f"""
select c.properties_net as net, count(*) as n_events,
    count(*) filter (f.properties_mag != c.properties_mag) as n_revised,
    avg(f.properties_mag) as avg_first_mag, avg(c.properties_mag) as avg_current_mag,
    avg(abs(c.properties_mag - f.properties_mag)) as avg_abs_change,
    max(abs(c.properties_mag - f.properties_mag)) as max_abs_change
from ({FIRST_VERSIONS}) f join ({LAST_VALID_VERSIONS}) c using (id)
where f.properties_mag is not null and c.properties_mag is not null group by 1
"""

DAILY_LOAD_ACTIVITY = """
with moments as (select valid_from as t from quake_history union all select valid_to from quake_history),
calendar as (select unnest(generate_series(min(t)::date, max(t)::date, interval 1 day))::date as d from moments),
arrivals as (select min(valid_from) as t from quake_history group by id)
select d as load_date,
    (select count(*) from quake_history where valid_from::date = d) as n_inserted,
    (select count(*) from quake_history where valid_to::date = d) as n_closed,
    (select count(*) from arrivals where t::date = d) as n_new_ids,
    (select count(*) from quake_history where valid_from::date <= d)
        - (select count(*) from quake_history where valid_to::date <= d) as n_open
from calendar
"""

LOAD_LAG_BY_NETWORK = f"""
with lags as (
    select properties_net as net, floor((epoch_us(valid_from) - properties_time * 1000) / 1000)::bigint as ms
    from ({FIRST_VERSIONS}) where {_EVENT_TIME} >= (select min(valid_from) from quake_history)
),
ranked as (
    select *, count(*) over (partition by net order by ms) as n_up_to, count(*) over (partition by net) as n from lags
)
select net, count(*) as n_events, min(ms) filter (100 * n_up_to >= 50 * n) as p50_ms,
    min(ms) filter (100 * n_up_to >= 95 * n) as p95_ms, max(ms) as max_ms
from ranked group by net
"""

HISTORY_AUDIT = f"""
with problems as (
    select id, 'no_valid' as problem from quake_history group by id having not bool_or(is_valid)
    union select id, 'many_valid' from quake_history where is_valid group by id having count(*) > 1
    union select id, 'repeated_row' from (from quake_history except all select distinct * from quake_history)
    union select a.id, 'overlap' from quake_history a join quake_history b on a.id = b.id
        where a is distinct from b
            and greatest(a.valid_from, b.valid_from) < least({_END.format("a")}, {_END.format("b")})
    union select a.id, 'went_back' from quake_history a join quake_history b on a.id = b.id
        where a.valid_from < b.valid_from and b.properties_updated < a.properties_updated
)
select id, problem, (select count(*) from quake_history h where h.id = problems.id) as n_versions from problems
"""

COMPACT_HISTORY = f"""
with spans as (
    select *, {_END.format("h")} as ends_at, row_number() over in_order as n,
        max({_END.format("h")}) over (in_order rows between unbounded preceding and 1 preceding) as end_before
    from quake_history h window in_order as (partition by {listed("h")} order by valid_from, {_END.format("h")})
),
runs as (
    select *, count(*) filter (valid_from - interval 60 second > end_before) over (partition by {EVENT_COLUMNS_SQL} order by n)
        as run
    from spans
)
select {EVENT_COLUMNS_SQL}, not isfinite(max(ends_at)) as is_valid, min(valid_from) as valid_from,
    case when isfinite(max(ends_at)) then max(ends_at) end as valid_to, count(*) as n_merged
from runs group by {EVENT_COLUMNS_SQL}, run
"""

EXACT_DISTINCT_EVENTS = """
select period, count(*) as n_versions, count(distinct id) as n_events
from quake_history, unnest([strftime(valid_from, '%Y-%m'), strftime(valid_from, '%Y'), 'all']) periods(period)
group by period
"""

EXACT_PLACE_TEXT_COUNTS = """
select properties_place, count(*) as n_rows from quake_history where properties_place is not null group by 1
"""
