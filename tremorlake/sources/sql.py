"""DuckDB SQL equivalents of the queries on responses, feed files and nested records."""

from __future__ import annotations

from tremorlake.functions.sql import TODAY, window_path
from tremorlake.schema import BIGINT, COORDINATES, DOUBLE, PROPERTY_TYPES, STRING
from tremorlake.sources.feed import DECLARED_FIELDS

FLATTEN_CATALOG = f"""
select id, type, {", ".join(f"properties.{name} as properties_{name}" for name in PROPERTY_TYPES)},
    geometry.type as geometry_type,
    {", ".join(f"geometry.coordinates[{n}] as geometry_{name}" for n, name in enumerate(COORDINATES, start=1))}
from quake_catalog
"""

EVENTS_IN_RANGE = f"""
select * from ({FLATTEN_CATALOG}) where year(epoch_ms(properties_time)) >= 1568 and epoch_ms(properties_time) < {TODAY}
"""

_CLASSIFIED_RESPONSES = """
select *, case
    when http_status is null then 'no_answer'
    when http_status != 200 then 'http_error'
    when json_type(document) is distinct from 'OBJECT' then 'not_json'
    when json_type(document, '$.features') is distinct from 'ARRAY' then 'no_features' end as problem
from (select *, case when json_valid(body) then body end as document from api_responses)
"""

UNUSABLE_RESPONSES = f"""
select response_id, start_date, end_date, split_time, http_status, problem
from ({_CLASSIFIED_RESPONSES}) where problem is not null
"""

LAND_FEED_FILES = f"""
with windows as (
    select {window_path("start_date::date", "end_date", "split_time")} as path, start_date, end_date, split_time,
        sum(json_array_length(document, '$.features')) filter (problem is null) as n
    from ({_CLASSIFIED_RESPONSES}) group by start_date, end_date, split_time
)
select path, start_date, end_date, split_time,
    case when is_listed then 'skipped' when n is null then 'failed' else 'landed' end as outcome,
    if(outcome = 'landed', n, 0)::bigint as n_lines
from (select *, path in (select path from landed_files) as is_listed from windows)
"""

_NUMBER_OR_NULL = "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
_TYPE_MISMATCH_CONDITIONS = [
    "json_type(j, '$.properties') not in ('OBJECT', 'NULL')",
    "json_type(j, '$.geometry') not in ('OBJECT', 'NULL')",
    "json_type(j, '$.geometry.coordinates') not in ('ARRAY', 'NULL')",
    f"len(list_filter(json_type(j, '$.geometry.coordinates[*]'), lambda kind: kind not in {_NUMBER_OR_NULL})) > 0",
    *(
        f"json_type(j, '$.properties.{name}') not in {_NUMBER_OR_NULL}"
        for name, data_type in PROPERTY_TYPES.items()
        if data_type != STRING
    ),
    *(
        f"try_cast(j ->> '$.properties.{name}' as double) % 1 != 0 or "
        f"((j ->> '$.properties.{name}') is not null and try_cast(j ->> '$.properties.{name}' as bigint) is null)"
        for name, data_type in PROPERTY_TYPES.items()
        if data_type == BIGINT
    ),
]

_CLASSIFIED_LINES = f"""
select *, case
    when json_type(j) is distinct from 'OBJECT' then 'not_json'
    when (j ->> '$.id') is null then 'no_id'
    when {" or ".join(_TYPE_MISMATCH_CONDITIONS)} then 'bad_type' end as reason
from (select *, case when json_valid(line) then line end as j from feed_lines)
"""

QUARANTINE_FEED_LINES = f"select line_id, file_id, line, reason from ({_CLASSIFIED_LINES}) where reason is not null"

_SQL_TYPES = {STRING: "varchar", DOUBLE: "double", BIGINT: "bigint"}
_FLAT_FIELDS = [
    *(
        f"try_cast(j ->> '$.properties.{name}' as {_SQL_TYPES[data_type]}) as properties_{name}"
        for name, data_type in PROPERTY_TYPES.items()
    ),
    "j ->> '$.geometry.type' as geometry_type",
    *(
        f"try_cast(j ->> '$.geometry.coordinates[{index}]' as double) as geometry_{name}"
        for index, name in enumerate(COORDINATES)
    ),
]

PARSE_FEED_LINES = f"""
select line_id, file_id, j ->> '$.id' as id, j ->> '$.type' as type, {", ".join(_FLAT_FIELDS)}
from ({_CLASSIFIED_LINES}) where reason is null
"""

FEED_FILE_VERDICTS = rf"""
with files as (
    select f.file_id, f.path,
        nullif(regexp_extract(string_split(f.path, '/')[-1], '\d{{4}}-\d\d-\d\d_\d{{4}}-\d\d-\d\d'), '') as dates,
        count(l.line_id) as n_lines, count(l.reason) as n_bad
    from landed_files f left join ({_CLASSIFIED_LINES}) l using (file_id)
    where not f.loaded group by f.file_id, f.path
)
select file_id, path, dates[1:10] as window_start, dates[12:21] as window_end, n_lines, n_bad,
    case when n_lines = 0 then 'empty' when n_bad > 0 then 'bad_lines' when dates is null then 'bad_name' else 'ok' end
        as verdict
from files
"""

FEED_SCHEMA_DRIFT = f"""
with objects as (select line_id, file_id, j from ({_CLASSIFIED_LINES}) where reason is distinct from 'not_json'),
parents as (
    select line_id, file_id, '' as prefix, j::json as object from objects
    union all select line_id, file_id, 'properties.', j -> '$.properties' from objects
    union all select line_id, file_id, 'geometry.', j -> '$.geometry' from objects
),
seen as (
    select line_id, file_id, prefix || member.key as field, member.type = 'NULL' as is_null
    from parents, json_each(object) member where json_type(object) = 'OBJECT'
),
listed as (select file_id, field from seen union select file_id, unnest({DECLARED_FIELDS}) from objects)
select file_id, field, field in {tuple(DECLARED_FIELDS)} as declared,
    count(distinct line_id) as n_present,
    count(distinct line_id) filter (is_null) as n_null,
    (select count(*) from objects where objects.file_id = listed.file_id) - count(distinct line_id) as n_missing
from listed left join seen using (file_id, field) group by listed.file_id, listed.field
"""
