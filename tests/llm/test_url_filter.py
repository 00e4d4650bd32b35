"""Compare URL filtering with brute-force matching of every rule against every URL."""

import random
import re

from cabcarbon.llm.url_filter import apply_url_rules
from tests.builders import make_frame
from tests.comparing import collect_rows


def get_url_verdicts(spark, pages, rules, **options):
    pages = make_frame(
        spark,
        pages,
        {"page_id": "bigint", "url": "string", "host": "int", "key": "int"},
    )
    rules = make_frame(
        spark, rules, dict.fromkeys(["host", "path", "verdict"], "string")
    )
    return collect_rows(apply_url_rules(pages, rules, **options))


def test_handles_edge_case_urls_and_rules(spark):
    rules = [("ORG", "/", "allow"), ("a.org", None, "block"), ("a.org", "", "allow")]
    rules += [(None, "/", "block"), ("org", "/x", None), ("org", "/#", "block")]
    urls = [
        None,
        "no scheme/a.org",
        "http://B.A.Org?q=/x",
        "x://ba.org/x://a.org#f",
        "//É://É.org",
        "a://org/",
    ]
    pages = [*enumerate(urls), *[(None, "http://a.org:80/" + "y" * 100_000)] * 2]
    assert get_url_verdicts(spark, pages, rules, default="review") == [
        *[(None, "a.org:80", "/" + "y" * 100_000, None, "review")] * 2,
        (0, "", "", None, "review"),
        (1, "", "", None, "review"),
        (2, "b.a.org", "", "a.org", "block"),
        (3, "ba.org", "/x://a.org", "org/", "allow"),
        (4, "É.org", "", None, "review"),
        (5, "org", "/", "org/", "allow"),
    ]


def test_allows_all_urls_without_rules(spark):
    assert get_url_verdicts(spark, [(1, "http://a.org/")], []) == [
        (1, "a.org", "/", None, "allow")
    ]


def test_nested_rules_apply_across_ranges_with_skewed_urls(spark):
    rng = random.Random(3)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "".join(
            rng.choices(["/", "/a", "/!", "/😀", "/\uffff"], k=rng.randint(0, 3))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = ["https://" + "".join(generate_host_and_path()) for _ in range(1400)] + [
        "https://a.a.a/a/"
    ] * 700

    def match_brute_force(url):
        host, path = re.fullmatch("https://([^/]*)(.*)", url).groups()
        matching_rules = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                verdict,
                host_suffix + path_prefix,
            )
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        return host, path, rule, verdict

    assert get_url_verdicts(spark, enumerate(urls), rules) == [
        (page_id, *match_brute_force(url)) for page_id, url in enumerate(urls)
    ]
