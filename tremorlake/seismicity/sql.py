"""DuckDB SQL equivalents of the seismicity queries, using naive pairwise comparison of events."""

from __future__ import annotations

from tremorlake.dashboard.sql import MAPPED_EVENTS, MONTHLY_TREND_BODY, WITH_MART
from tremorlake.functions.sql import distance_km
from tremorlake.layers.sql import STAGED_EVENT_COLUMNS_SQL, mart
from tremorlake.sources.sql import FLATTEN_CATALOG

LOCATED_EVENTS = """
select id, properties.net as net, properties.mag as mag, properties.time as ms,
    geometry.coordinates[1] as lon, geometry.coordinates[2] as lat
from quake_catalog where lon between -180 and 180 and lat between -90 and 90
"""

_MEASURED_EVENTS = (
    f"select * from ({LOCATED_EVENTS}) where mag is not null and ms is not null"
)
_DAY_MS = "86400000::bigint"

NEAR_DUPLICATE_EVENTS = f"""
with located as ({LOCATED_EVENTS})
select a.id as id_a, b.id as id_b, abs(a.ms - b.ms) as gap_ms, {distance_km("a", "b")} as distance_km
from located a join located b on b.ms between a.ms - 16000 and a.ms + 16000
where a.id < b.id and a.net != b.net and distance_km <= 100
"""

AFTERSHOCK_COUNTS = f"""
with measured as ({_MEASURED_EVENTS}), followed as (
    select s.id, e.ms - s.ms as delay, e.mag as later_mag
    from measured s join measured e on e.ms > s.ms and e.ms <= s.ms + 30 * {_DAY_MS}
    where s.mag >= 6 and e.mag < s.mag and {distance_km("s", "e")} <= 100
)
select id, mag, count(delay) as n_aftershocks, count(*) filter (delay <= {_DAY_MS}) as n_first_day,
    max(later_mag) as max_aftershock_mag
from measured left join followed using (id) where mag >= 6 group by id, mag
"""

AFTERSHOCK_FAMILIES = f"""
with recursive measured as ({_MEASURED_EVENTS}), parents as (
    select e.id, first(s.id order by s.ms desc, s.id) as parent_id
    from measured e join measured s on s.ms < e.ms and s.ms >= e.ms - 7 * {_DAY_MS}
    where s.mag >= 5 and s.mag > e.mag and {distance_km("s", "e")} <= 50 group by e.id
),
families as (
    select id, null::varchar as parent_id, id as root_id, 0::bigint as generation
    from measured where id not in (select id from parents)
    union all select p.id, p.parent_id, f.root_id, f.generation + 1 from parents p join families f on f.id = p.parent_id
)
select * from families
"""

_MAIN_SHOCKS = f"""
select {STAGED_EVENT_COLUMNS_SQL} from ({FLATTEN_CATALOG})
where id not in (select id from ({AFTERSHOCK_FAMILIES}) where generation > 0)
"""

MAIN_SHOCK_TREND = f"with mart as ({mart(_MAIN_SHOCKS)}), {MONTHLY_TREND_BODY}"

EVENT_ALIAS_GROUPS = """
with recursive names as (
    select id, id as name from quake_catalog
    union select id, name from quake_catalog, unnest(string_split(properties.ids, ',')) pieces(name) where name != ''
),
links as (select distinct a.id, b.id as other from names a join names b using (name)),
reach as (
    select id, id as member from quake_catalog
    union select r.id, l.other from reach r join links l on l.id = r.member
),
grouped as (select id, min(member) as group_id, count(*) as group_size from reach group by id)
select id, group_id, group_size,
    row_number() over (partition by group_id order by properties.updated desc nulls last, id) = 1 as is_preferred
from grouped join quake_catalog using (id)
"""

QUAKE_PRONE_ZONES = f"""
with recursive cells as (
    {WITH_MART}
    select floor(2 * lon)::bigint as x, floor(2 * lat)::bigint as y, count(*) as n
    from ({MAPPED_EVENTS}) where type = 'earthquake' group by all
),
busy as (select * from cells qualify n * count(*) over () >= sum(n) over ()),
links as (
    select a.x, a.y, b.x as next_x, b.y as next_y, b.n as next_n
    from busy a join busy b on abs(a.x - b.x) in (0, 1, 719) and abs(a.y - b.y) <= 1
),
reach as (
    select x, y, n, x as member_x, y as member_y, n as member_n from busy
    union select r.x, r.y, r.n, next_x, next_y, next_n from reach r join links l on l.x = member_x and l.y = member_y
)
select x as cell_x, y as cell_y, n as n_events,
    min(member_x) as zone_x, first(member_y order by member_x, member_y) as zone_y,
    count(*) as zone_cells, sum(member_n)::bigint as zone_events
from reach group by x, y, n
"""
