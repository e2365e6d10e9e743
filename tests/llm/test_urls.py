import re

from creatorlens.llm import jobs, urls

RULES = {"net/": "block", "example.net/en/": "allow", "a.org/x": "block"}


def expected(url):
    """Host, path and rule by the definition."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("", "") if not found else (re.sub("[A-Z]", lambda c: c[0].lower(), found[1]), found[2])
    fits = [r for r in RULES if (host == (name := r.split("/")[0]) or host.endswith("." + name)) and path.startswith(r[len(name):])]
    return host, path, max(fits, key=len, default=None)


def test_rules_and_odd_addresses(spark):
    """Made-up addresses, among them null, empty, very long and repeated ones."""
    given = [None, "", "no address", "HTTP://WWW.Example.NET/en/1?q=://b", "http://example.net", "http://example.net/EN/", "https://net/a", "x://a.org/xy#z",
             "x://b.a.org/x/?", "x://ba.org/x", "http://É.net/\n/a", "http://planet/", "http://h.com/" + "a/" * 50_000, "://", "http://example.net/en/", "http://example.net/en/"]
    pages = spark.createDataFrame([(i % 15, u, "x", 1.0) for i, u in enumerate(given)], "page_id int, url string, host string, probability double")
    found = urls.judge(pages, RULES).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "") for r in found) == sorted(
        (i % 15, *expected(u)[:2], expected(u)[2] or "") for i, u in enumerate(given))
    assert all(r.verdict == RULES[r.rule] for r in found if r.rule)
    assert urls.judge(pages.limit(0), RULES).count() == 0
    # Nothing to learn from: what no rule covers is allowed.
    assert {r.verdict for r in urls.judge(pages, {}).collect()} == {"allow"}


def test_learns_from_labelled_addresses(spark):
    """Made-up addresses: blocked ones have long numbers and many parameters, and every fifth label is held out."""
    rows = [(i, f"https://site{i % 40}.example.com/news/story-{i}" if i % 2 else
             f"https://site{i % 40}.example.com/go/{i * 7919 % 99991:012d}?a={i}&b={i * 3}&session={i * 31}", 1 - i % 2) for i in range(1500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, blocked int")
    found = {r.page_id: r.verdict for r in urls.judge(pages, {}, pages.where("page_id % 5 != 0").select("url", "blocked")).collect()}
    assert sum(found[i] == ("block" if blocked else "allow") for i, _, blocked in rows if i % 5 == 0) >= 0.98 * 300


def test_every_page_gets_a_verdict(spark, small):
    found = jobs.url_verdicts(spark, small)
    pages = jobs.table(spark, small, "pages")
    assert found.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert found.select("page_id").exceptAll(pages.select("page_id")).isEmpty() and found.count() == pages.count()
    assert found.where("verdict not in ('allow', 'block') or verdict is null").isEmpty()
