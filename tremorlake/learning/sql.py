"""DuckDB reference SQL for the closed-form fits, and for the rows that the predictive models must score."""

from __future__ import annotations

from tremorlake.dashboard.sql import WITH_MART
from tremorlake.history.sql import FIRST_VERSIONS, LAST_VALID_VERSIONS

FIT_MAGNITUDE_FREQUENCY = f"""
{WITH_MART}, quakes as (select place, mag from mart where type = 'earthquake' and mag is not null and place != ''),
fullest as (
    select place, first(band order by n desc, band) as complete_from
    from (select place, floor(mag * 2) / 2 as band, count(*) as n from quakes group by all) group by place
)
select place, complete_from, count(*) as n_fitted, avg(mag) as mean_mag,
    log10(exp(1)) / (mean_mag - complete_from) as b_value, b_value / sqrt(n_fitted) as b_error
from quakes join fullest using (place) where mag >= complete_from
group by place, complete_from having n_fitted >= 10 and max(mag) > complete_from
"""

FIT_MAGNITUDE_CONVERSION = """
with readings as (
    select id, lower(trim(properties_magType, ' ')) as scale,
        last(properties_mag order by valid_from, hash_value) as mag
    from quake_history where properties_mag is not null and scale != '' group by id, scale
),
pairs as (
    select a.scale as from_scale, b.scale as to_scale, a.mag as x, b.mag as y
    from readings a join readings b on a.id = b.id and a.scale != b.scale
),
fits as (
    select from_scale, to_scale, count(*) as n_events, regr_slope(y, x) as slope, regr_intercept(y, x) as intercept
    from pairs group by from_scale, to_scale having count(*) >= 10 and count(distinct x) > 1
)
select from_scale, to_scale, n_events, slope, intercept, sqrt(avg(pow(y - slope * x - intercept, 2))) as rmse
from fits join pairs using (from_scale, to_scale) group by all
"""

LATER_REVIEWED_REPORTS = f"""
select id, f.properties_mag as first_mag, c.properties_mag as reviewed_mag
from ({FIRST_VERSIONS}) f join ({LAST_VALID_VERSIONS}) c using (id)
where lower(f.properties_status) = 'automatic' and lower(c.properties_status) = 'reviewed'
    and first_mag is not null and reviewed_mag is not null and f.valid_from >= '2024-01-01'
"""

LATER_BLAST_LABELS = """
select id, case when lower(properties.status) = 'reviewed' then properties.type in ('quarry blast', 'explosion') end
    as label
from quake_catalog where epoch_ms(properties.time) >= '2024-01-01'
"""
