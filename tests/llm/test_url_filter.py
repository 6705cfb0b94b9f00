import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpus import (
    sort_rows,
    ascii_lower,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from usage_ledger.llm import queries
from usage_ledger.llm.frames import read_table
from usage_ledger.llm.url_filter import UrlRule, filter_urls, is_junk_page

PAGE_SCHEMA = "page_id long, url string, junk boolean"


def reference_rule_match(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def reference_trie(records: list[tuple]) -> dict[tuple, list]:
    """Group the (remaining segments, label, id) records under one trie node by template suffix."""
    children = defaultdict(list)
    branches = defaultdict(list)
    for record in filter(lambda record: record[0], records):
        children[record[0][0]].append((record[0][1:], *record[1:]))
    for segment, child_records in children.items():
        branches[
            (
                segment
                if len(child_records) >= 3 or segment in ("", "{n}", "{id}")
                else "*"
            )
        ] += child_records
    siblings_by_suffix = defaultdict(dict)
    templates = defaultdict(list)
    for segment, child_records in branches.items():
        for suffix, members in reference_trie(child_records).items():
            siblings_by_suffix[suffix][segment] = members
    for suffix, siblings in siblings_by_suffix.items():
        labelled = {
            segment: labels
            for segment, members in siblings.items()
            if (labels := get_non_null_labels(members))
        }
        mostly_bad = [
            segment
            for segment, labels in labelled.items()
            if sum(labels) > len(labels) / 2
        ]
        majority = (
            mostly_bad
            if len(mostly_bad) > len(labelled) / 2
            else labelled.keys() - mostly_bad
        )
        p = laplace_smoothed_rate(
            [label for segment in majority for label in labelled[segment]]
        )
        outliers = {
            segment
            for segment, x in labelled.items()
            if (sum(x) - len(x) * p) ** 2 > 3.84 * len(x) * p * (1 - p)
        }
        for segment, members in siblings.items():
            templates[
                (
                    "{any}"
                    if len(labelled) - len(outliers) >= 3 and segment not in outliers
                    else segment
                ),
                *suffix,
            ] += members
    return templates | (
        {(): terminal_records}
        if (terminal_records := [record for record in records if not record[0]])
        else {}
    )


def get_non_null_labels(records: list[tuple]) -> list[bool]:
    return [label for _, label, _ in records if label is not None]


def laplace_smoothed_rate(labels: list[bool]) -> float:
    return (sum(labels) + 1) / (len(labels) + 2)


def reference_verdicts(pages: list[tuple]) -> list[tuple]:
    """Return (id, verdict, template, bad share) for each (id, url, junk) page. Assumes paths have no long hexadecimal IDs."""
    records_by_host = defaultdict(list)
    rule_verdicts = {}
    results = []
    for i, url, junk in pages:
        host, path, _, rule_verdicts[i] = reference_rule_match(url)
        records_by_host[host].append(
            (
                re.sub("[0-9]+", "{n}", path).split("/", 8),
                rule_verdicts[i] == "block" if rule_verdicts[i] else junk,
                i,
            )
        )
    for template, members in (
        leaf
        for records in records_by_host.values()
        for leaf in reference_trie(records).items()
    ):
        bad_share = laplace_smoothed_rate(get_non_null_labels(members))
        learned_verdict = "block" if bad_share >= 0.8 else "allow"
        results += [
            (i, rule_verdicts[i] or learned_verdict, "/".join(template), bad_share)
            for *_, i in members
        ]
    return sorted(results)


def test_handles_edge_case_urls_and_empty_input(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/1",
            "://",
            "http://example.com",
            "HTTP://WWW.Example.COM/en/X?a=/b#c",
        ),
        *(
            "http://a.www.example.com/en/",
            "http://notexample.com/en/1",
            "http://example.com/EN/1",
            "x://Ü.net/es/\n",
        ),
        *(
            "http://a.net:80/es/1",
            "http://a.net?x=/es/",
            "a://b://c.net/fr/",
            "http://a.org" + "/x" * 5_000,
        ),
        *["http://example.com/en/1"] * 2,
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(None, url, None) for url in urls], PAGE_SCHEMA)
    )
    verdicts_df = filter_urls(pages_df, queries.URL_RULES)
    expected = [
        (url, *reference_rule_match(url)[:3], reference_rule_match(url)[3] or "allow")
        for url in urls
    ]
    assert collect_sorted_rows(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)
    assert filter_urls(pages_df.limit(0), queries.URL_RULES).count() == 0


def test_templates_generalise_and_merge_only_similar_branches(spark):
    names = ["ann", "bob", "cy", "dee", "eli", "fay"]
    labelled_urls = [
        *((f"http://a.org/user/{name}/likes", True) for name in names),
        *((f"http://a.org/news/{i}", i == 0) for i in range(20)),
        *(
            (f"http://b.org/{tag}/{i}/page", True)
            for tag in ("tag", "cat", "day")
            for i in range(12)
        ),
        *((f"http://b.org/story/{i}/page", False) for i in range(4)),
        ("http://c.org/tag/1/page", True),
    ]
    expected = {
        "http://a.org/user/gus/likes": ("block", "/user/*/likes"),
        "http://a.org/news/77": ("allow", "/news/{n}"),
        **{
            f"http://b.org/year/{i}/page": ("block", "/{any}/{n}/page")
            for i in range(3)
        },
        "http://b.org/story/9/page": ("allow", "/story/{n}/page"),
        "http://c.org/tag/2/page": ("allow", "/*/{n}/*"),
        "http://d.org/0123456789abcdef0123": ("allow", "/{id}"),
    }
    pages_df = spark.createDataFrame(
        [(0, *row) for row in labelled_urls] + [(1, url, None) for url in expected],
        PAGE_SCHEMA,
    )
    verdicts_df = filter_urls(pages_df, [], F.col("junk")).filter("page_id = 1")
    assert {
        url: tuple(rest)
        for url, *rest in collect_sorted_rows(verdicts_df, "url", "verdict", "template")
    } == expected


def test_support_is_counted_per_parent_and_branches_merge_bottom_up(spark):
    rng = random.Random(0)
    words = ["spam", "ads", "junk", "news", "docs", "blog", "7", "", *"uvwxyz"]
    urls = [("a.org/user/news/x", None), ("b.org/t/one/1", None)]
    urls += [(f"a.org/docs/news/{i}", False) for i in range(5)] + [
        (f"a.org/user/{name}/x", True) for name in "abcdef"
    ]
    urls += [
        (f"b.org/{top}/{sub}/{i}", True)
        for top in "pqrs"
        for sub in ("one", "two", "six")
        for i in range(3)
    ]
    for _ in range(3_000):
        path = rng.choices(
            words, [9] * 8 + [1] * 6, k=rng.choice([0, 1, 2, 3, 3, 3, 10])
        )
        junk = rng.random() < (0.95 if set(path[:1]) & set(words[:3]) else 0.1)
        urls.append(
            (
                "/".join([rng.choice(["c.org", "d.org"]), *path]),
                rng.choice([junk, junk, None]),
            )
        )
    pages = [(i, f"http://{url}", junk) for i, (url, junk) in enumerate(urls)]
    verdicts_df = filter_urls(
        spark.createDataFrame(pages, PAGE_SCHEMA), queries.URL_RULES, F.col("junk")
    )
    actual = collect_sorted_rows(
        verdicts_df, "page_id", "verdict", "template", "bad_share"
    )
    assert actual == reference_verdicts(pages)
    assert actual[0][1:3] == ("block", "/user/*/x")
    assert {row[1:3] for row in actual[13:49]} == {("block", "/{any}/{any}/{n}")}
    assert 500 < sum(row[1] == "block" for row in actual) < 1_200


def test_first_rule_wins_length_ties_and_block_threshold_is_inclusive(spark):
    pages = [
        (0, "http://a.org/xy", None),
        *((1, f"http://b.net/{i}", True) for i in range(3)),
    ]
    rules = [UrlRule("allow", "org", "/xy"), UrlRule("block", "a.org", "/")]
    verdicts_df = filter_urls(
        spark.createDataFrame(pages, PAGE_SCHEMA), rules, F.col("junk")
    )
    assert set(collect_sorted_rows(verdicts_df, "rule", "verdict", "bad_share")) == {
        ("org/xy", "allow", 1 / 3),
        (None, "block", 0.8),
    }


def test_flags_short_or_symbol_heavy_pages_as_junk(spark):
    bodies = [
        f"<p>{generate_text(0, 60)}</p>",
        f"<script>{generate_text(0, 60)}</script>",
        "a### " * 60,
        None,
    ]
    pages_df = spark.createDataFrame(list(enumerate(bodies)), "i int, html string")
    labelled_df = pages_df.withColumn("junk", is_junk_page(F.col("html")))
    assert [junk for _, junk in collect_sorted_rows(labelled_df, "i", "junk")] == [
        False,
        True,
        True,
        None,
    ]


def test_query_matches_reference_rules_with_trie_fallback(spark, data_dir):
    labelled_df = read_table(spark, data_dir, "pages").withColumn(
        "junk", is_junk_page(F.col("html"))
    )
    pages = collect_sorted_rows(labelled_df, "page_id", "url", "junk")
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert collect_sorted_rows(verdicts_df, "page_id", "host", "path", "rule") == [
        (i, *reference_rule_match(url)[:3]) for i, url, _ in pages
    ]
    assert collect_sorted_rows(
        verdicts_df, "page_id", "verdict", "template", "bad_share"
    ) == reference_verdicts(pages)
