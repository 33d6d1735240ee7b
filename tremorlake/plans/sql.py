"""DuckDB SQL equivalents of the download planning queries."""

from __future__ import annotations

from tremorlake.functions.sql import TODAY, window_path


def _count_events_sql(start_ms: str, end_ms: str) -> str:
    return f"(select count(*) from quake_catalog where properties.time >= {start_ms} and properties.time < {end_ms})"


_WINDOW_EVENT_COUNT = _count_events_sql(
    "epoch_ms(window_start::timestamp)", "epoch_ms(window_end::timestamp)"
)


def _calendar_windows_sql(start: str) -> str:
    """Build SQL that splits [start, today) into monthly windows, or weekly ones for months over the row limit."""
    return f"""
    with calendar as (select unnest(range({start}::timestamp, {TODAY}::timestamp, interval 1 day))::date as d),
    counted as (
        select d, count(id) as n from calendar left join quake_catalog on epoch_ms(properties.time)::date = d group by d
    ),
    placed as (
        select *, sum(n) over same_month as n_month, min(d) over same_month as first_day
        from counted window same_month as (partition by date_trunc('month', d))
    )
    select row_limit, min(d) as window_start, max(d) + 1 as window_end,
        if(n_month > row_limit, 'week', 'month') as kind, sum(n)::bigint as n_events
    from (select *, unnest([20000, 100])::bigint as row_limit from placed)
    group by row_limit, first_day, n_month, if(n_month > row_limit, (d - first_day) // 7, 0)
    """


PLAN_BACKFILL_WINDOWS = f"""
with early as (
    select unnest([20000, 100])::bigint as row_limit, date '1568-01-01' as window_start, date '1950-01-01' as window_end
),
windows as (
    select *, 'single' as kind, {_WINDOW_EVENT_COUNT} as n_events from early
    union all select * from ({_calendar_windows_sql("date '1950-01-01'")})
)
select *, n_events > row_limit as over_limit, {window_path("window_start", "window_end", "kind != 'single'")} as path
from windows
"""

LAST_EVENT_TIME = "(select epoch_ms(max(properties_time)) from quake_history)"

PLAN_CATCH_UP = f"select *, {LAST_EVENT_TIME} as last_event_time from ({_calendar_windows_sql(f'{LAST_EVENT_TIME}::date')})"

PENDING_WINDOWS = f"""
select window_start, window_end, kind, n_events, path from ({PLAN_BACKFILL_WINDOWS})
where row_limit = 20000 and path not in (select path from landed_files)
"""


def _parse_date_sql(text: str) -> str:
    is_well_formed = rf"regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d?') and not starts_with({text}, '0000')"
    return f"case when {is_well_formed} then try_cast({text} as date) end"


REQUESTED_RANGES = f"""
select request_id, requested_at, split_time,
    {_parse_date_sql("start_date")} as range_start, {_parse_date_sql("end_date")} as range_end
from load_requests
"""

PLAN_REQUESTED_RANGES = f"""
with ranges as ({REQUESTED_RANGES}),
valid as (select * from ranges where range_start is not null and range_end is not null),
calendar as (
    select request_id, unnest(range(range_start::timestamp, range_end::timestamp, interval 1 day))::date as d
    from valid where split_time is not false
),
windows as (
    select request_id, min(d) as window_start, max(d) + 1 as window_end
    from calendar group by request_id, date_trunc('month', d)
    union all select request_id, range_start, range_end from valid where not split_time
)
select request_id, 'planned' as status, window_start, window_end, {_WINDOW_EVENT_COUNT} as n_events from windows
union all
select request_id, if(request_id in (select request_id from valid), 'empty', 'invalid'), null, null, null
from ranges where request_id not in (select request_id from windows)
"""

LANDING_GAPS = rf"""
with names as (select string_split(path, '/')[-1] as name from landed_files),
covers as (
    select {_parse_date_sql("name[12:21]")} as first_day, {_parse_date_sql("name[23:32]")} as day_after
    from names where regexp_full_match(name, 'earthquake_\d{{4}}-\d\d-\d\d_\d{{4}}-\d\d-\d\d\.ndjson')
),
uncovered as (
    select unnest(range(timestamp '1568-01-01', {TODAY}::timestamp, interval 1 day))::date as d
    except select unnest(range(first_day::timestamp, day_after::timestamp, interval 1 day))::date from covers
),
gaps as (
    select min(d) as window_start, max(d) + 1 as window_end, count(*) as n_days
    from (select d, d - (row_number() over (order by d))::int as stretch from uncovered) group by stretch
)
select window_start as gap_start, window_end as gap_end, n_days, {_WINDOW_EVENT_COUNT} as n_events from gaps
"""

SPLIT_WINDOWS_TO_LIMIT = f"""
with recursive windows as (
    select row_limit, epoch_ms(window_start::timestamp) as start_ms, epoch_ms(window_end::timestamp) as end_ms,
        0::bigint as n_splits, n_events
    from ({PLAN_BACKFILL_WINDOWS})
    union all
    select row_limit, half_start, half_end, n_splits + 1, {_count_events_sql("half_start", "half_end")}
    from (
        select row_limit, n_splits,
            unnest([start_ms, start_ms + (end_ms - start_ms) // 2]) as half_start,
            unnest([start_ms + (end_ms - start_ms) // 2, end_ms]) as half_end
        from windows where n_events > row_limit and end_ms - start_ms > 1
    )
)
select * from windows where n_events <= row_limit or end_ms - start_ms = 1
"""
