"""Brute-force DuckDB SQL reference implementations of the text queries, or of their fixed (non-learned) parts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from tremorlake.llm.url_filter import SUSPECT_WORDS


def _ascii_lower(text: str) -> str:
    return f"translate(coalesce({text}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_SUSPECT_DOMAIN_PATTERN = f".*[.](([^.]*-)?({'|'.join(SUSPECT_WORDS)})(-[^.]*)?[.].*)"

BASE_QUALITY_COUNTS = f"""
with split as (
    select doc_id, coalesce(text, '') as whole, regexp_extract_all(whole, {_WORD_PATTERN}) as words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) as lines
    from documents
),
windows as (select doc_id, start, words[start:start + 4] as run from split, unnest(range(1, len(words) - 3)) t(start)),
repeated as (from windows qualify count(*) over (partition by doc_id, run) > 1),
covered as (select doc_id, count(distinct start + step) as n from repeated, range(5) t(step) group by doc_id)
select doc_id, len(words) as n_words, length(regexp_replace(whole, '[\\x20\\x09-\\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) as n_symbols, len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(n, 0) as n_repeat_words, n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed
from split left join covered using (doc_id)
"""

BENCHMARK_HITS = f"""
with texts as (select doc_id, regexp_extract_all({_ascii_lower("text")}, {_ALPHANUMERIC_WORD_PATTERN}) as words from documents),
items as (
    select item_id, regexp_extract_all({_ascii_lower("text")}, {_ALPHANUMERIC_WORD_PATTERN}) as words, least(len(words), 10) as width
    from benchmark where width > 0
),
wanted as (select item_id, words[s:s + width - 1] as run from items, unnest(range(1, len(words) - width + 2)) t(s)),
present as (
    select doc_id, s, width, words[s:s + width - 1] as run
    from texts, (select distinct width from items), unnest(range(1, len(words) - width + 2)) t(s)
),
hits as (
    select doc_id, count(distinct s + step) as n, list_sort(list(distinct item_id::varchar)) as ids
    from present join wanted using (run), unnest(range(width)) t(step) group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n, 0) as n_hit, coalesce(len(ids), 0) as n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) as items_sha256, n_hit > 0 as contaminated
from texts left join hits using (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
with recursive texts as (select doc_id, regexp_extract_all({_ascii_lower("text")}, {_WORD_PATTERN}) as words from documents),
shingles as (
    select distinct doc_id, array_to_string(words[s:s + 2], ' ') as shingle
    from texts, unnest(range(1, greatest(len(words) - 1, 2))) t(s) where len(words) > 0
),
sizes as (select doc_id, count(shingle) as n_shingles from texts left join shingles using (doc_id) group by doc_id),
shared as (
    select a.doc_id as a, b.doc_id as b, count(*) as n from shingles a join shingles b using (shingle) group by all
),
links as (
    select a, b from shared join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
),
reach as (select doc_id, doc_id as member from texts union select doc_id, b from reach join links on a = member)
select doc_id, n_shingles, min(member) as component_id, doc_id = component_id as kept
from sizes join reach using (doc_id) group by doc_id, n_shingles
"""

URL_VERDICTS = f"""
with urls as (
    select page_id, {_ascii_lower("regexp_extract(url, '://([^/?#]*)', 1)")} as host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') as path,
        nullif(regexp_extract('.' || host, '{_SUSPECT_DOMAIN_PATTERN}', 1), '') as listed
    from pages
),
rules(verdict, domain, prefix) as (
    values ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
)
select page_id, host, path, domain || prefix as rule,
    coalesce(verdict, if(listed is null, 'allow', 'block')) as verdict, listed as listed_domain
from urls left join rules on ends_with('.' || host, '.' || domain) and starts_with(path, prefix)
qualify row_number() over (partition by page_id order by length(domain || prefix) desc) = 1
"""
