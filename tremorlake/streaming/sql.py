"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from __future__ import annotations

from tremorlake.functions.sql import EVENT_COLUMNS_SQL, place_name, place_origin
from tremorlake.layers.sql import LATEST_STAGED_ROWS, STAGED_EVENT_COLUMNS_SQL, mart

STREAM_LATEST_MART = mart(
    f"select {STAGED_EVENT_COLUMNS_SQL} from ({LATEST_STAGED_ROWS})"
)

STREAM_DAILY_PLACE_COUNTS = f"""
select time::date as event_date, place, count(*) as n_events, max(mag) as max_mag
from ({STREAM_LATEST_MART}) group by all
"""

STREAM_DISTINCT_DELIVERIES = f"select distinct {EVENT_COLUMNS_SQL} from staged_rows"

STREAM_LATE_ARRIVALS = """
select loaded_at, watermark, count(*) as n_rows,
    count(properties_updated) filter (watermark is null or properties_updated > watermark) as n_fresh,
    count(*) filter (properties_updated <= watermark) as n_late,
    count(*) filter (properties_updated is null) as n_undated
from (
    select *, (select max(properties_updated) from staged_rows e where e.loaded_at < s.loaded_at) as watermark
    from staged_rows s
)
group by loaded_at, watermark
"""

STREAM_STRONG_EVENT_ALERTS = """
with counted as (
    select row_id, loaded_at, id, properties_mag as mag
    from staged_rows where properties_mag is not null and properties_updated is not null
    qualify properties_updated = max(properties_updated) over (partition by id order by loaded_at, row_id)
)
select row_id, loaded_at, id, if(mag >= 5, 'raised', 'withdrawn') as action, mag
from counted qualify (mag >= 5) != lag(mag >= 5, 1, false) over (partition by id order by loaded_at, row_id)
"""

STREAM_ACTIVITY_BURSTS = f"""
with events as (
    select id, {place_name("origin")} as place, properties.time as ms, properties.mag as mag
    from (select *, {place_origin("properties.place")} as origin from quake_catalog)
),
paused as (
    select *, ms - lag(ms) over (partition by place order by ms, id) > 6 * 3600000 as after_pause
    from events where place != '' and ms is not null
)
select place, epoch_ms(min(ms)) as first_time, epoch_ms(max(ms)) as last_time, count(*) as n_events, max(mag) as max_mag
from (select *, count(*) filter (after_pause) over (partition by place order by ms, id) as burst from paused)
group by place, burst having count(*) >= 5
"""
