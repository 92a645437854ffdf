"""Test URL rules, the blocklist and its Bloom filter. All URLs and embedded credentials are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, concat, lit

from revlake.llm import filter_urls, queries
from revlake.llm.bloom import BlockedBloomFilter
from revlake.llm.urls import canonicalize_url, extract_host, extract_path
from tests.llm.support import (
    run_reference_sql,
    table,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.costs import recorded_steps, rows_scanned


def run_url_filter(spark, pages, blocklist=(), rules=None, **options):
    pages = with_clashing_columns(
        table(spark, "page_id long, url string", pages), "host", "keys", "verdict"
    )
    rules = (
        None
        if rules is None
        else table(spark, "verdict string, host string, path string", rules)
    )
    result_df = filter_urls(
        pages,
        table(spark, "url string", [(url,) for url in blocklist]),
        rules,
        **options,
    )
    return result_df.select("page_id", "rule", "verdict", "is_listed")


def test_extracts_host_and_path_and_canonicalizes_url(spark):
    expected = [
        (
            "HTTP://WWW.Ex.test:80/A//b/?z=1&utm_source=x&a=2#top",
            "www.ex.test:80",
            "/A//b/",
            "ex.test/A/b?a=2&z=1",
        ),
        ("https://me:word@ex.test./", "me:word@ex.test.", "/", "ex.test/"),
        (
            "http://É.test:8080?to=http://other.test/x",
            "É.test:8080",
            "",
            "É.test:8080/?to=http://other.test/x",
        ),
        ("http://ex.test#/a?b", "ex.test", "", "ex.test/"),
        ("file:///etc", "", "/etc", None),
        ("ex.test/a", "", "", None),
        (None, "", "", None),
    ]
    url = col("url")
    urls_df = table(spark, "url string", [row[:1] for row in expected])
    assert_same_rows(
        urls_df.select(
            url, extract_host(url), extract_path(url), canonicalize_url(url)
        ),
        expected,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(120_000).withColumn("key", concat(lit("k"), "id"))
    bloom = BlockedBloomFilter(keys_df.filter("id < 20000"))
    candidates_df = keys_df.filter(bloom.may_contain(array("key"))[0])
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert 0 < candidates_df.filter("id >= 20000").count() < 250


@pytest.mark.parametrize(
    "max_filter_bytes", [32, 1 << 20], ids=["overfull filter", "roomy filter"]
)
def test_verdicts_match_brute_force_rule_evaluation(
    spark, as_on_a_cluster, max_filter_bytes
):
    rng = random.Random(6)
    hosts = [
        "test",
        "a.test",
        "ba.test",
        "b.a.test",
        "c.b.a.test",
        "a.test.other",
        "x.invalid",
    ]
    paths = ["", "/", "/en", "/en/", "/en/1", "/enx", "/EN/1", "/fr/2"]
    host_paths = list(product(hosts, paths))
    rules = [
        (rng.choice(["allow", "block"]), host, path)
        for host, path in rng.choices(host_paths[2:40], k=14)
    ]
    blocklist = {(host, path.strip("/")) for host, path in rng.sample(host_paths, 15)}
    pages = list(enumerate(host_paths + [("b.a.test", "/en/1")] * 30))

    def get_expected_row(page_id, host, path):
        matches = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        is_listed = (host, path.strip("/")) in blocklist
        _, verdict, rule = max(
            matches, default=(0, "block" if is_listed else "allow", None)
        )
        return page_id, rule, verdict, is_listed

    urls = [
        (page_id, f"https://{host.upper()}{path}#top")
        for page_id, (host, path) in pages
    ]
    result_df = run_url_filter(
        spark, urls, map("/".join, blocklist), rules, max_filter_bytes=max_filter_bytes
    )
    assert_same_rows(
        result_df,
        [get_expected_row(page_id, *host_path) for page_id, host_path in pages],
    )


def reference_verdict(url):
    """Return the URL's host, path, longest matching rule and that rule's verdict."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    rules = {"com/": "allow", "www.example.com/en/": "allow"}
    rules |= dict.fromkeys(["example.com/en/", "net/es/", "net/fr/"], "block")
    domains = [
        host.split(".", n_dropped)[-1] for n_dropped in range(host.count(".") + 1)
    ]
    matching_rules = [
        rule for rule in rules for domain in domains if (domain + path).startswith(rule)
    ]
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, rules.get(rule)


def test_url_verdicts_query_applies_site_policy_and_blocklist_in_single_scan(
    spark, sample_dir, tmp_path
):
    urls = pq.read_table(f"{sample_dir}/pages.parquet")["url"].to_pylist() + [
        None,
        "example.com/en/",
        "://",
    ]
    hosts = [
        "com",
        "EXAMPLE.com",
        "a.example.com",
        "anexample.com",
        "a.www.example.com",
        "a.net",
        "a.net:80",
        "planet",
    ]
    urls += [
        f"http://{host}{path}"
        for host, path in product(hosts, ["", "/en", "/en/a", "/EN/", "/es/", "?/fr/"])
    ]
    blocklist = set(urls[::9])
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    pq.write_table(pa.table({"url": list(blocklist)}), tmp_path / "blocklist.parquet")

    with recorded_steps(spark) as plan_nodes:
        result_df = queries.url_verdicts(spark, str(tmp_path))
        rows = sorted(result_df.collect())

    assert_same_rows(
        rows, run_reference_sql("url_verdicts", str(tmp_path), "pages", "blocklist")
    )
    for row, url in zip(rows, urls, strict=True):
        *parts, verdict = reference_verdict(url)
        assert row[1:5] == (*parts, verdict or ("block" if row.is_listed else "allow"))
        assert row.is_listed or url not in blocklist or not row.host
    assert len({row.rule for row in rows}) == 6
    assert rows_scanned(plan_nodes, "pages.parquet") == len(
        urls
    ) and not uses_python_udf(result_df)


def test_handles_edge_case_pages_blocklist_entries_and_rules(spark):
    long_url = "http://" + "a." * 50_000 + "test" + "/b" * 50_000
    pages = [(1, None), (2, ""), (3, "bad.test"), *[(4, "http://bad.test")] * 2]
    pages += [(None, "ftp://bad.test/"), (5, long_url)]
    blocklist = [None, "", "http://bad.test/", "bad.test", long_url]
    rules = [
        ("allow", "A.test", None),
        ("block", None, "/"),
        (None, "test", ""),
        ("block", "", ""),
    ]
    assert_same_rows(
        run_url_filter(spark, pages, blocklist, rules),
        [
            *((page_id, None, "allow", False) for page_id in (1, 2, 3)),
            *((page_id, None, "block", True) for page_id in (4, 4, None)),
            (5, "a.test", "allow", True),
        ],
    )


def test_handles_empty_tables(spark):
    assert run_url_filter(spark, [], ["bad.test"]).collect() == []
    assert_same_rows(
        run_url_filter(spark, [(1, "http://a.test/")], rules=[]),
        [(1, None, "allow", False)],
    )
