import os
import re

from tributary.llm import url_filter


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    if not m:
        return "", "", None
    host, path = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]
    fits = [r for _, r in url_filter.RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, max(fits, key=len, default=None)


def test_every_page_has_its_parts_rule_and_verdict(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    # Made up for the test.
    more = ["HTTP://WWW.Example.COM/en/1?x=://a", "no scheme/net/es/", None, "x://net", "x://anet/es/1", "a://b.net/es/#x", "://", "x://com//a", "x://h/" + "a/" * 20]
    rows = list(urls.items()) + [(-n, u) for n, u in enumerate(more, 1)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert len(found) == len(rows)
    verdicts = {r: v for v, r in url_filter.RULES}
    for row in found:
        host, path, rule = plain(dict(rows)[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdicts[rule] if rule else row.verdict in ("allow", "block")


def test_templates_generalise_ids_and_carry_labels(spark):
    # Made up: one branch of a host is labelled bad, another good; the rules see only some of its pages.
    rows = [(n, f"http://shop.test/{kind}/{n}{end}") for n, (kind, end) in enumerate(
        [("spam", "/x")] * 40 + [("news", "/x")] * 40 + [("spam", "")] * 5 + [("news", "")] * 5)]
    rules = [("block", "shop.test/spam/1"), ("block", "shop.test/spam/3"), ("allow", "shop.test/news/5"), ("allow", "shop.test/news/6")]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id int, url string"), rules).collect()}
    assert found[20].template == "/spam/*/x" and found[20].verdict == "block"
    assert found[45].template == "/news/*/x" and found[45].verdict == "allow"


def test_templates_without_labels_take_those_of_similar_ones(spark):
    # Made up: nearly all labelled pages are blocked.
    paths = {"a.test/win/": "block", "a.test/bet/": "block", "a.test/new/": "block",  # unlabelled, all of its host is blocked
             "b.test/x/win/": "block", "b.test/x/odd/": "block", "b.test/y/blog/": "allow", "b.test/x/new/": "block", "b.test/y/new/": "allow",
             "c.test/win/": "block",  # from other hosts
             "d.test/about/": "allow"}  # nothing is known
    rules = [(v, p) for p, v in paths.items() if "new" not in p and p[0] in "ab"]
    rows = [(f"{p}{n}", f"http://{p}{n}") for p in paths for n in range(30)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id string, url string"), rules).collect()
    assert {(r.page_id.rstrip("0123456789"), r.verdict) for r in found} == set(paths.items())
    assert {r.purity for r in found if r.host == "d.test"} == {0.5}
