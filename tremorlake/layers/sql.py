"""DuckDB SQL equivalents of the layer models and their reports."""

from __future__ import annotations

from tremorlake.functions.sql import AS_OF_TIMESTAMP, content, place_name, place_origin
from tremorlake.history.sql import (
    CURRENT_AT_LOOK_BACK,
    VERSIONS_AFTER_CATCH_UP,
    VERSIONS_AFTER_RELOADING,
)
from tremorlake.schema import EVENT_COLUMNS, VERSION_COLUMNS

HISTORY = "select * from quake_history"

_STAGING_EXPRESSIONS = {
    "properties_time": "epoch_ms(properties_time) as properties_time",
    "properties_updated": "epoch_ms(properties_updated) as properties_updated",
    "properties_magType": "properties_magType as properties_mag_type",
}
STAGED_EVENT_COLUMNS_SQL = ", ".join(
    _STAGING_EXPRESSIONS.get(name, name) for name in EVENT_COLUMNS
)
_VERSION_COLUMNS_SQL = ", ".join(VERSION_COLUMNS)


def staging(history_sql: str) -> str:
    return f"select {STAGED_EVENT_COLUMNS_SQL}, {_VERSION_COLUMNS_SQL} from ({history_sql})"


def warehouse(staging_sql: str) -> str:
    return (
        f"select * exclude ({_VERSION_COLUMNS_SQL}) from ({staging_sql}) where is_valid"
    )


def mart(events_sql: str) -> str:
    return f"""
    select id, properties_time as time, year(properties_time) as year, month(properties_time) as month,
        dayofweek(properties_time) + 1 as day_of_week, properties_updated as updated, properties_type as type,
        geometry_latitude as latitude, geometry_longitude as longitude, geometry_altitude as altitude,
        properties_mag as mag, properties_mag_type as mag_type, {place_name("place_orig")} as place, place_orig
    from (select *, {place_origin("properties_place")} as place_orig from ({events_sql}))
    where year(properties_time) >= 1950
    """


def latest_versions_sql(staging_sql: str) -> str:
    order_by = "properties_updated desc nulls last, valid_from desc, hash_value desc"
    return f"select * from ({staging_sql}) qualify row_number() over (partition by id order by {order_by}) = 1"


def incremental_merge_sql(
    target_sql: str,
    source_sql: str,
    full_refresh_sql: str,
    updated_column: str = "properties_updated",
) -> str:
    """Return SQL for a table after an incremental run, falling back to `full_refresh_sql` if it has no watermark."""
    return f"""
    with kept as ({target_sql}),
    watermark as (select max({updated_column}) as mark from kept),
    delta as (select * from ({source_sql}) where {updated_column} > (from watermark))
    select * from kept where (from watermark) is not null and id not in (select id from delta)
    union all select * from delta
    union all select * from ({full_refresh_sql}) where (from watermark) is null
    """


def mart_after_two_runs(first_history_sql: str, second_history_sql: str) -> str:
    """Return SQL for the mart after a full build from the first history and an incremental run from the second."""
    return f"""
    with staging_one as ({staging(first_history_sql)}),
    warehouse_one as ({warehouse("from staging_one")}),
    versions as ({staging(second_history_sql)}),
    staging_two as ({incremental_merge_sql("from staging_one", latest_versions_sql("from versions"), "from versions")}),
    valid_two as ({warehouse("from staging_two")}),
    warehouse_two as ({incremental_merge_sql("from warehouse_one", "from valid_two", "from valid_two")}),
    charted_two as ({mart("from warehouse_two")})
    select * from ({incremental_merge_sql(mart("from warehouse_one"), "from charted_two", "from charted_two", "updated")})
    """


def _with_placeholder_hash(versions_sql: str) -> str:
    return f"select *, 0::bigint as hash_value from ({versions_sql})"


STAGING_FULL_REFRESH = staging(HISTORY)
WAREHOUSE_FULL_REFRESH = warehouse(STAGING_FULL_REFRESH)
BUILD_MODELS_FULL = mart(WAREHOUSE_FULL_REFRESH)
BUILD_MODELS_TEST_RUN = mart(
    warehouse(staging(f"{HISTORY} order by id, valid_from, hash_value limit 100"))
)
DAILY_LOAD_AND_BUILD = mart_after_two_runs(
    HISTORY, _with_placeholder_hash(VERSIONS_AFTER_CATCH_UP)
)

CORRECT_RANGES_AND_REFRESH = f"""
with old_mart as ({BUILD_MODELS_FULL}), new_mart as ({mart(warehouse(staging(_with_placeholder_hash(VERSIONS_AFTER_RELOADING))))})
select 'old' as side, * from (from old_mart except all from new_mart)
union all select 'new', * from (from new_mart except all from old_mart)
"""

MART_INCREMENTAL_BY_LOAD_TIME = f"""
with touched as (select id from quake_history where valid_from > {AS_OF_TIMESTAMP} or valid_to > {AS_OF_TIMESTAMP})
select *, 1::bigint as written_in_run from ({mart(staging(CURRENT_AT_LOOK_BACK))}) where id not in (from touched)
union all select *, 2 from ({BUILD_MODELS_FULL}) where id in (from touched)
"""

LATEST_STAGED_ROWS = """
select * from staged_rows
qualify row_number() over (partition by id order by properties_updated desc nulls last, row_id desc) = 1
"""

UPSERT_MONTH_PARTITIONS = f"""
with target as (select id, date_trunc('month', epoch_ms(properties_time))::date as m from quake_history where is_valid),
delta as (select id, date_trunc('month', epoch_ms(properties_time))::date as m from ({LATEST_STAGED_ROWS})),
tallies as (
    select m, 'before' as kind from target
    union all select t.m, 'removed' from target t join delta using (id)
    union all select t.m, 'moved_out' from target t join delta d using (id) where t.m is distinct from d.m
    union all select m, 'added' from delta
)
select m as event_month, count(*) filter (kind = 'before') as n_before, count(*) filter (kind = 'removed') as n_removed,
    count(*) filter (kind = 'moved_out') as n_moved_out, count(*) filter (kind = 'added') as n_added,
    n_before - n_removed + n_added as n_after
from tallies group by m
"""

_NULL_COUNTS = """
select '{0}' as layer, column_name, n_rows, n_rows - n_filled as n_null
from (select count(*) as n_rows, count(columns(*)) from ({1}))
unpivot (n_filled for column_name in (columns(* exclude (n_rows))))
"""

NOT_NULL_CHECKS = f"""
select *, column_name in ('id', 'valid_from', 'hash_value') as required, not (required and n_null > 0) as passed
from (
    {_NULL_COUNTS.format("staging", STAGING_FULL_REFRESH)}
    union all {_NULL_COUNTS.format("warehouse", WAREHOUSE_FULL_REFRESH)}
    union all {_NULL_COUNTS.format("mart", BUILD_MODELS_FULL)}
)
"""

DUPLICATE_ID_CHECKS = f"""
select scope, loaded_at, id, count(*) as n_rows, count(distinct content) as n_contents
from (
    select 'batch' as scope, loaded_at, id, {content("s")} as content from staged_rows s
    union all select 'warehouse', null, id, {content("h")} from quake_history h where is_valid
    union all select 'mart', null, id, {content("h")} from quake_history h
        where is_valid and year(epoch_ms(properties_time)) >= 1950
)
group by scope, loaded_at, id having count(*) > 1
"""

LAYER_WATERMARKS = f"""
select 'staging' as layer, count(*) as n_rows,
    max(properties_time) as last_event_time, max(properties_updated) as watermark
from ({STAGING_FULL_REFRESH})
union all select 'history', count(*), max(properties_time), max(properties_updated) from ({STAGING_FULL_REFRESH})
union all select 'warehouse', count(*), max(properties_time), max(properties_updated) from ({WAREHOUSE_FULL_REFRESH})
union all select 'mart', count(*), max(time), max(updated) from ({BUILD_MODELS_FULL})
"""

WATERMARK_MISSED_ROWS = f"""
with earlier as (select * from quake_history where valid_from <= {AS_OF_TIMESTAMP})
select id, valid_from, properties_updated, watermark, case
    when properties_updated is null then 'no_update_time'
    when id not in (select id from earlier) then 'late_event'
    when exists (from earlier e where e.id = h.id and e.properties_updated = h.properties_updated)
        then 'same_update_time'
    else 'late_revision' end as reason
from (select *, (select max(properties_updated) from earlier) as watermark from quake_history) h
where is_valid and valid_from > {AS_OF_TIMESTAMP} and watermark is not null and (properties_updated > watermark) is not true
"""
