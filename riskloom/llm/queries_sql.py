"""DuckDB reference SQL that defines the expected results of some corpus queries."""

_WHITESPACE_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_NORMALISED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _word_position_ctes(words_sql: str) -> str:
    """Build the CTEs `docs` (a `words` list per document) and `placed` (a row per word position)."""
    return f"""
docs as (select doc_id, {words_sql} as words from documents),
placed as (select doc_id, unnest(words) as word, unnest(range(len(words))) as place from docs)"""


def _windows_cte(width: int) -> str:
    """Build a CTE of sliding windows of `width` words, truncated at the end of each text."""
    return f"""
windows as (
    select doc_id, place, list(word) over (
        partition by doc_id order by place rows between current row and {width - 1} following
    ) as words
    from placed)"""


_COVERED_SPANS_CTES = """
islands as (
    select doc_id, {'start': min(place)::int, 'end': max(place)::int + 1} as span
    from (select *, place - row_number() over (partition by doc_id order by place) as island
          from covered)
    group by doc_id, island),
spanned as (
    select doc_id, sum(span.end - span.start)::bigint as n_covered,
        list(span order by span) as spans
    from islands group by doc_id)"""

REPEATED_SPANS_SQL = f"""
with {_word_position_ctes(_WHITESPACE_WORDS_SQL)}, {_windows_cte(35)},
repeats as (
    select doc_id, place from windows where len(words) = 35
    qualify count(*) over (partition by array_to_string(words, ' ')) > 1),
covered as (select distinct doc_id, place + unnest(range(35)) as place from repeats),
{_COVERED_SPANS_CTES},
kept as (
    select doc_id, string_agg(word, ' ' order by place) as text
    from placed anti join covered using (doc_id, place) group by doc_id)
select doc_id, len(words) as n_words, coalesce(n_covered, 0) as n_removed,
    sha256(coalesce(kept.text, '')) as kept_sha256, coalesce(spans, []) as spans
from docs left join spanned using (doc_id) left join kept using (doc_id)"""

QUALITY_SIGNALS_SQL = rf"""
with {_word_position_ctes(_WHITESPACE_WORDS_SQL)}, {_windows_cte(5)},
repeats as (
    select doc_id, place from windows where len(words) = 5
    qualify count(*) over (partition by doc_id, words) > 1),
covered as (
    select doc_id, count(distinct place) as n_covered
    from (select doc_id, place + unnest(range(5)) as place from repeats) group by doc_id),
lined as (
    select doc_id, coalesce(text, '') as whole,
        [line for line in string_split(whole, chr(10))
         if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines
    from documents)
select doc_id, len(words) as n_words,
    coalesce(list_sum([length(word) for word in words]), 0)::bigint as word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(n_covered, 0) as n_repeat_words,
    n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed
from docs join lined using (doc_id) left join covered using (doc_id)"""

URL_VERDICTS_SQL = """
with rules(verdict, host, path) as (values
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
places as (
    select page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages)
select page_id, places.host, places.path, rules.host || rules.path as rule,
    coalesce(verdict, 'allow') as verdict
from places left join rules
    on ends_with('.' || places.host, '.' || rules.host) and starts_with(places.path, rules.path)
qualify row_number() over (partition by page_id order by length(rule) desc) = 1"""

BENCHMARK_HITS_SQL = f"""
with {_word_position_ctes(_NORMALISED_WORDS_SQL)}, {_windows_cte(10)},
items as (select item_id, {_NORMALISED_WORDS_SQL} as words from benchmark),
item_windows as (
    select item_id, words[place + 1 : place + 10] as words
    from (select *, unnest(range(greatest(len(words) - 9, 1))) as place from items)
    where len(words) > 0),
stretches as (
    select doc_id, place, words[1 : size] as words
    from windows join (select distinct len(words) as size from item_windows) on size <= len(words)),
found as (select doc_id, place, words, item_id from stretches join item_windows using (words)),
covered as (select distinct doc_id, place + unnest(range(len(words))) as place from found),
{_COVERED_SPANS_CTES},
named as (
    select doc_id, count(*) as n_items, string_agg(item, ',' order by item) as listed
    from (select distinct doc_id, item_id::varchar as item from found where item_id is not null)
    group by doc_id)
select doc_id, len(words) as n_words, coalesce(n_covered, 0) as n_hit,
    coalesce(n_items, 0) as n_items, sha256(coalesce(listed, '')) as items_sha256,
    n_hit > 0 as contaminated, coalesce(spans, []) as spans
from docs left join spanned using (doc_id) left join named using (doc_id)"""
