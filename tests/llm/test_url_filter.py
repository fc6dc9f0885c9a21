"""Url rules against a plain loop over all rules."""

import random
import re

from newslens.llm.url_filter import PATTERN_RULES, SITE_RULES, judge_urls

RULES = [*(SITE_RULES | PATTERN_RULES).items(), ("*", "allow"), ("example.com/de/x", "allow")]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    named, general = [], []
    for rule, verdict in RULES:
        if "*" in rule:
            if re.match("(?s).*" + ".*".join(map(re.escape, rule.split("*"))), host + path):
                general.append((len(rule), rule, verdict))
            continue
        site, at = rule.split("/", 1)
        if (host == site or host.endswith("." + site)) and path.startswith("/" + at):
            named.append((len(rule), rule, verdict))
    best = max(named) if named else None
    return host, path, best and best[1], best[2] if best else max(general)[2] if general else "allow"


def test_matches_a_plain_loop(table):
    rng = random.Random(5)
    hosts = ["example.net", "Example.COM", "a.example.com", "notexample.com", "example.org", "org", "net", "x.net:80", "", "ads.tracker.io", "casino-x.com", "É.net"]
    paths = ["", "/", "/en/", "/en", "/de/x/1", "/de/", "/fr/a", "/login/now", "/loginx/", "/a/search/b", "//en/", "/DE/", "/%7E/\n/cart/"]
    urls = [f"{rng.choice(['http://', 'https://', 'x://', ''])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?a=/cart/', '#/ads/', '?u=http://org/fr/'])}" for _ in range(900)]
    rows = [(i, u, None) for i, u in enumerate([*urls, None, "", "://", "a://b://c/"])]
    got = judge_urls(table(rows, "page_id long, url string, host string"), table(RULES, "rule string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: plain(u) for i, u, _ in rows}
    assert len(got) == len(rows)


def test_equal_rows_and_pages_without_an_id_are_judged_each(table):
    rows = [(1, "http://a.net/x"), (1, "http://a.net/x"), (1, "http://a.net/x?y"), (None, None), (None, None)]
    got = judge_urls(table(rows, "page_id long, url string"), table(RULES, "rule string, verdict string")).collect()
    assert sorted((r.page_id or 0, r.verdict) for r in got) == [(0, "allow")] * 2 + [(1, "block")] * 3


def test_without_pages_or_rules(table):
    rules, none = table(RULES, "rule string, verdict string"), table([], "rule string, verdict string")
    assert judge_urls(table([], "page_id long, url string"), rules).count() == 0
    assert judge_urls(table([(1, "http://a.net/")], "page_id long, url string"), none).first().verdict == "allow"
