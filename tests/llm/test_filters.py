import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stocktally.llm import bloom, queries
from stocktally.llm.quality import Threshold, evaluate_quality, filter_by_quality
from stocktally.llm.url_filter import (
    UrlRule,
    canonicalize_url,
    classify_urls,
    build_block_list,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    split,
    add_dirty_rows,
    words,
)
from tests.support import collect_sorted

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text: str | None) -> tuple:
    tokens = split(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_quality_metrics_match_reference(spark, rng):
    fuzz_texts = [
        "".join(
            rng.choices(["a ", "b ", "A ", "\n", "\r", "#", "😀"], k=rng.randrange(60))
        )
        for _ in range(200)
    ]
    quality_df = evaluate_quality(
        add_dirty_rows(
            documents(
                spark,
                [
                    *EDGE_CASE_TEXTS,
                    *fuzz_texts,
                    random_text(rng, 30_000),
                    "x " * 30_000,
                ],
            )
        )
    )
    for row in quality_df.collect():
        assert tuple(row.quality[name] for name in METRIC_COLUMNS) == reference_metrics(
            row.text
        )
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_each_threshold_rejects_violating_documents(spark, rng):
    unique_words = [f"word{i}" for i in range(100)]
    cases = {
        " ".join(["the", *unique_words[:49]]): [],
        f"our shop\n{random_text(rng, 80)}\nour shop": [],
        " ".join(["the", *unique_words[:48]]): ["length"],
        " ".join(["the", "of", *unique_words[:48], *unique_words[50:75] * 2]): [],
        " ".join(["the", "of", *unique_words[:47], *unique_words[50:75] * 2]): [
            "repeated_words"
        ],
        f"{random_text(rng, 80)} {'x' * 1000}": ["word_length"],
        " | ".join(random_text(rng, 3) for _ in range(40)): ["symbols"],
        random_text(rng, 80).upper(): ["capitals"],
        " ".join(unique_words): ["stop_words"],
        random_text(rng, 200) + "\nsee more" * 4: ["repeated_lines"],
        random_text(rng, 100)
        + f"\n{'-' * 500}" * 2: ["word_length", "repeated_line_text"],
        "\n".join(["the", *unique_words[:49]]): ["line_length"],
        "": ["length"],
        None: ["length"],
    }
    docs = documents(spark, cases)
    assert {
        row.text: row.quality.failed for row in evaluate_quality(docs).collect()
    } == cases
    assert (
        filter_by_quality(docs).collect()
        == docs.filter("doc_id in (0, 1, 3)").collect()
    )


def test_custom_thresholds_override_defaults(spark, rng):
    docs = documents(spark, [" ".join(words(rng, count)) for count in (2, 3, 4)])
    assert collect_sorted(
        filter_by_quality(docs, [Threshold("three", "n_words", least=3, most=3)]),
        "doc_id",
    ) == [(1,)]


def test_quality_verdicts_agree_with_labels(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    verdicts_df = queries.quality_verdicts(spark, dataset_dir).join(
        spark.read.parquet(f"{dataset_dir}/labels.parquet"), "doc_id"
    )
    rows = verdicts_df.collect()
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.95
    )
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.3


def test_canonicalize_url_normalizes_variants(spark):
    cases = {
        "HTTPS://me@WWW.Example.org.:443//a//B/?utm_source=x&z=1&a=2#top": "example.org/a/B?a=2&z=1",
        "http://example.org/": "example.org",
        "http://example.org:8080?": "example.org:8080",
        "example.org/a": None,
        "http:///a": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonicalize_url(col("url"))).collect()) == cases


def test_longest_matching_rule_takes_precedence_with_block_list_fallback(spark):
    rules = [
        UrlRule("allow", "com"),
        UrlRule("block", "example.com", "/en/"),
        UrlRule("allow", "www.example.com", "/en/"),
    ]
    cases = {
        "http://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
            False,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
            False,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow", False),
        "http://example.com/EN/bad": ("example.com", "/EN/bad", "com/", "allow", True),
        "http://example.com?next=http://x/en/": (
            "example.com",
            "",
            None,
            "allow",
            False,
        ),
        "https://www.example.org/bad/#top": (
            "www.example.org",
            "/bad/",
            None,
            "block",
            True,
        ),
        "x://É.org/a\nb": ("É.org", "/a\nb", None, "allow", False),
        "example.org/bad": ("", "", None, "allow", False),
        "": ("", "", None, "allow", False),
        None: ("", "", None, "allow", False),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr(
        "*", "1 as host", "2 as listed"
    )
    block_list = [
        "http://example.org/bad",
        "http://example.org/bad",
        "http://example.com/EN/bad",
        None,
        "",
    ]
    classified_df = classify_urls(
        pages,
        spark.createDataFrame([(url,) for url in block_list], "url string"),
        rules,
    )
    assert Counter(collect_sorted(classified_df)) == Counter(
        (page_id, *cases[url]) for page_id, url in rows
    )


def test_rule_ties_resolve_to_first_rule_and_long_urls_are_not_truncated(spark):
    rules = [UrlRule("block", "org", "/ab/"), UrlRule("allow", "b.org", "/a")]
    long_url = "http://example.net/" + "x/" * 200_000
    urls = ["http://b.org/ab/", f"{long_url}1", f"{long_url}2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    actual = collect_sorted(
        classify_urls(pages, pages.filter("page_id = 1"), rules),
        "page_id",
        "rule",
        "verdict",
    )
    assert actual == [(0, "org/ab/", "block"), (1, None, "block"), (2, None, "allow")]


def test_link_farm_targets_are_blocked_by_canonical_url(spark):
    # The pages are synthetic.
    links = "<a HREF='HTTPS://www.Shop.example.org:443/deal/?ref=farm'> <a href='//b.example.org'>"
    links += '<a href="/unfetched">'
    crawl = [
        ("http://spam-farm.example.org/1", links),
        ("http://shop.example.org/deal#top", "<a href='/about'>"),
        ("http://b.example.org/", None),
        ("http://shop.example.org/about", ""),
        ("http://nospam.example.org/", None),
    ]
    pages = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(crawl)],
        "page_id long, url string, html string",
    )
    block_list_df = build_block_list(pages, ["spam"])
    assert ("http://spam-farm.example.org/unfetched",) in collect_sorted(block_list_df)
    assert collect_sorted(classify_urls(pages, block_list_df), "page_id", "listed") == [
        (n, n < 3) for n in range(5)
    ]


def test_url_query_matches_brute_force(spark, data_dir):
    dataset_dir, expected = data_dir / "sf0.01", []
    verdicts = dict.fromkeys(["com/", "www.example.com/en/"], "allow")
    verdicts |= dict.fromkeys(["example.com/en/", "net/es/", "net/fr/"], "block")
    for page_id, url in collect_sorted(
        pq.read_table(dataset_dir / "pages.parquet"), "page_id", "url"
    ):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        labels = host.lower().split(".")
        suffixes = tuple(
            ".".join(labels[start:]) + path for start in range(len(labels))
        )
        rule = max(
            (
                rule
                for rule in verdicts
                for suffix in suffixes
                if suffix.startswith(rule)
            ),
            key=len,
            default=None,
        )
        is_listed = bool(
            set(queries.LINK_FARM_KEYWORDS) & set(re.split("[.-]", host.lower()))
        )
        expected.append(
            (
                page_id,
                host.lower(),
                path,
                rule,
                verdicts.get(rule, "block" if is_listed else "allow"),
                is_listed,
            )
        )
    assert collect_sorted(queries.url_verdicts(spark, str(dataset_dir))) == expected


@pytest.mark.parametrize("max_filter_bytes", [8, 2**20])
def test_bloom_filter_false_positives_do_not_block_urls(spark, max_filter_bytes):
    pages = spark.range(3000, numPartitions=2).selectExpr(
        "id as page_id", "'http://example.org/' || id as url"
    )
    classified_df = classify_urls(
        pages, pages.filter("page_id % 3 = 0"), max_filter_bytes=max_filter_bytes
    )
    assert collect_sorted(classified_df, "page_id", "verdict") == [
        (n, "allow" if n % 3 else "block") for n in range(3000)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    inserted_keys, absent_keys = np.random.default_rng(0).integers(
        0, 2**64, (2, 50_000), np.uint64
    )
    bits = np.zeros(bloom.required_blocks(len(inserted_keys), 16), np.uint64)
    np.bitwise_or.at(
        bits,
        bloom.block_indices(inserted_keys, len(bits)),
        bloom.key_bit_masks(inserted_keys),
    )
    assert bloom.might_contain(
        bits[bloom.block_indices(inserted_keys, len(bits))], inserted_keys
    ).all()
    assert (
        bloom.might_contain(
            bits[bloom.block_indices(absent_keys, len(bits))], absent_keys
        ).mean()
        < 0.006
    )
