"""DuckDB reference SQL for the dashboard queries."""

from __future__ import annotations

from tremorlake.functions.sql import place_name, place_origin, place_rule
from tremorlake.layers.sql import BUILD_MODELS_FULL

CURRENT_MART = BUILD_MODELS_FULL
WITH_MART = f"with mart as ({CURRENT_MART})"

NORMALISE_PLACES = f"""
select *, {place_name("place_orig")} as place
from (select distinct properties_place, {place_origin("properties_place")} as place_orig from quake_history)
"""

PLACE_RULE_COVERAGE = f"""
{WITH_MART}
select rule, count(id) as n_events, count(distinct place_orig) as n_origins, count(distinct place) as n_places,
    count(id) filter (coalesce(place, '') = '') as n_unplaced
from range(1, 8) rules(rule) left join (select *, {place_rule("place_orig")} as rule from mart) using (rule)
group by rule
"""

DASH_FILTER = f"""
{WITH_MART}
select * from mart
where time >= '2023-07-15' and time < '2024-01-10' and place = 'california' and mag_type in ('ml', 'md')
    and mag between 1.5 and 5
"""

DASH_TOP_PLACES = f"""
{WITH_MART}
select row_number() over (order by count(*) desc, place) as position, place, count(*) as n_events,
    count(*) filter (mag >= 5) as n_strong, max(mag) as max_mag, count(*) / sum(count(*)) over () as share
from mart where type = 'earthquake' and place != '' group by place qualify position <= 20
"""

DASH_STRONGEST_PER_YEAR = f"""
{WITH_MART}
select year, row_number() over (partition by year order by mag desc, time, id, place nulls last) as position,
    id, time, mag, place
from mart where mag is not null qualify position <= 10
"""

DASH_PLACE_YEAR_CHANGE = f"""
{WITH_MART}, counts as (select place, year, count(*) as n from mart where place != '' group by place, year)
select c.place, c.year, c.n as n_events, coalesce(b.n, 0) as n_year_before, c.n / b.n as growth,
    rank() over (partition by c.year order by c.n desc) as year_rank
from counts c left join counts b on b.place = c.place and b.year = c.year - 1
"""

MONTHLY_TREND_BODY = """
calendar as (select unnest(generate_series(timestamp '1950-01-01', max(time), interval 1 month)) as m from mart)
select year(m) as year, month(m) as month, count(id) as n_events, avg(mag) as avg_mag, max(mag) as max_mag,
    (sum(count(id)) over (order by m rows 11 preceding))::bigint as n_last_12_months
from calendar left join mart on date_trunc('month', time) = m group by m
"""

DASH_MONTHLY_TREND = f"{WITH_MART}, {MONTHLY_TREND_BODY}"

DASH_WEEKDAY = f"""
{WITH_MART}, slots as (select type, unnest(range(1, 8)) as day_of_week, count(*) as n_all from mart group by type)
select s.type, s.day_of_week, count(m.id) as n_events, count(m.id) / n_all as share
from slots s left join mart m on m.type is not distinct from s.type and m.day_of_week = s.day_of_week
group by s.type, s.day_of_week, n_all
"""

DASH_MAGNITUDE_TYPES = f"""
{WITH_MART}
select mag_type, count(*) as n_events, count(mag) as n_with_mag,
    min(mag) as min_mag, avg(mag) as avg_mag, max(mag) as max_mag
from mart group by mag_type
"""

DASH_MAGNITUDE_DEPTH_BANDS = f"""
{WITH_MART}, banded as (
    select floor(mag * 2) / 2 as mag_from, case
        when altitude < 70 then 'shallow' when altitude < 300 then 'intermediate' when altitude >= 300 then 'deep'
        else 'unknown' end as depth_class
    from mart where mag is not null
)
select depth_class, mag_from, count(*) as n_events,
    (select count(*) from banded h where h.depth_class = b.depth_class and h.mag_from >= b.mag_from) as n_at_least
from banded b group by depth_class, mag_from
"""

DASH_FILTER_TOTALS = f"""
{WITH_MART}
select grouping(year, place, mag_type, mag_band)::bigint as rolled_up, year, place, mag_type, mag_band,
    count(*) as n_events, max(mag) as max_mag
from (select *, floor(mag)::bigint as mag_band from mart)
group by cube (year, place, mag_type, mag_band) having count(*) > 0
"""

DASH_ACTIVITY_SPIKES = f"""
{WITH_MART}, daily as (
    select place, time::date as event_date, count(*) as n_events, max(mag) as max_mag
    from mart where place != '' group by all
)
select d.place, d.event_date, d.n_events, coalesce(sum(p.n_events), 0)::bigint as n_prior, d.max_mag
from daily d left join daily p on p.place = d.place and d.event_date - p.event_date between 1 and 30
group by d.place, d.event_date, d.n_events, d.max_mag having d.n_events >= 5 and 6 * d.n_events > n_prior
"""

MAPPED_EVENTS = """
select *, if(longitude = 180, -180, longitude) as lon, latitude as lat
from mart where latitude between -90 and 90 and longitude between -180 and 180
"""

DASH_MAP_CELLS = f"""
{WITH_MART}, places as (
    select zoom, floor(lon / size)::bigint as cell_x, floor(lat / size)::bigint as cell_y, place,
        count(*) as n, max(mag) as mag
    from (select *, unnest([0, 1, 2])::bigint as zoom, unnest([4, 1, 0.25])::double as size from ({MAPPED_EVENTS}))
    group by all
)
select zoom, cell_x, cell_y, sum(n)::bigint as n_events, max(mag) as max_mag,
    first(place order by n desc, place) filter (place != '') as top_place
from places group by zoom, cell_x, cell_y
"""

MAGNITUDES_BY_PLACE = f"{WITH_MART} select place, list(mag order by mag) from mart where mag is not null group by place"

EVENTS_WITH_STRATA = f"""
{WITH_MART}
select id, time, latitude, longitude, mag,
    case when mag >= 6 then 'strong' when mag >= 4 then 'moderate' else 'weak' end as stratum,
    case stratum when 'strong' then 1 when 'moderate' then 10 else 100 end::bigint as weight
from mart
"""
