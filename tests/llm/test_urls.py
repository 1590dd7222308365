import random

import pytest

from riskloom.errors import DataError
from riskloom.llm import queries, queries_sql
from riskloom.llm.urls import RULE_SCHEMA, classify_urls
from riskloom.runtime import create_local_dataframe
from tests.support import assert_same_rows

# All URLs are synthetic test data.
LONG_HOST = "a." * 5000 + "net"
LONG_PATH = "/es/" + "x/" * 50_000
CASES = [
    (
        "x://WWW.Example.COM/en/A?q=/es/",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://blog.example.com/en/#top",
        "blog.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.net?to=http://a.net/es/", "example.net", "", None, "allow"),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("://É.net/fr/\nx", "É.net", "/fr/\nx", "net/fr/", "block"),
    (f"ftp://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/es/", "block"),
    ("example.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def judged(spark, urls, rules, **options):
    pages_df = create_local_dataframe(spark, [(url,) for url in urls], "url string")
    return classify_urls(
        pages_df, create_local_dataframe(spark, rules, RULE_SCHEMA), **options
    )


def test_handles_edge_case_urls_duplicate_rows_and_column_name_collisions(spark):
    rows = [(None, "x", "y", "z", url) for url, *_ in CASES * 2]
    schema = "page_id int, digest string, row string, Host string, url string"
    pages_df = create_local_dataframe(spark, rows, schema)
    result_df = classify_urls(
        pages_df, create_local_dataframe(spark, queries.URL_RULES, RULE_SCHEMA)
    )
    assert result_df.columns == [
        "page_id",
        "digest",
        "row",
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_same_rows(result_df, [(None, "x", "y", *case) for case in CASES * 2])


def test_tie_breaking_and_incomplete_rules(spark):
    rules = [
        ("allow", "a.test", "/"),
        ("block", "test", "/xy"),
        ("allow", "B.test", None),
        ("block", "b.test", ""),
        (None, "c.test", "/"),
        ("allow", None, "/"),
        ("allow", "", ""),
    ]
    urls = ["x://a.test/xyz", "x://b.test", "x://c.test/", None]
    result_df = judged(spark, urls, rules, default="block")
    expected = [
        ("a.test/", "allow"),
        ("b.test", "block"),
        (None, "block"),
        (None, "block"),
    ]
    assert_same_rows(result_df.select("rule", "verdict"), expected)


def test_full_digest_resolves_hash_prefix_collisions(spark):
    rng = random.Random(0)

    def make_location():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [(rng.choice(["allow", "block"]), *make_location()) for _ in range(400)]
    locations = [make_location() for _ in range(600)]
    expected = []
    for host, path in locations:
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((f"x://{host}{path}", host, path, rule, verdict))
    assert_same_rows(
        judged(spark, [row[0] for row in expected], rules, prefix_bytes=1), expected
    )


def test_empty_pages_or_rules(spark):
    assert_same_rows(judged(spark, [], queries.URL_RULES), [])
    assert_same_rows(
        judged(spark, ["x://a/b"], []), [("x://a/b", "a", "/b", None, "allow")]
    )


def test_unknown_verdict_raises_data_error(spark):
    with pytest.raises(DataError, match="deny"):
        judged(spark, [], [("deny", "test", "/")])


def test_query_matches_sql(spark, sample):
    result_df = queries.url_verdicts(spark, sample.folder)
    assert_same_rows(result_df, sample.sql(queries_sql.URL_VERDICTS_SQL))
