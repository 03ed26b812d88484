"""Rules and address models on made-up addresses."""

import random

import numpy as np
import pytest

from caremart.llm import url_filter
from caremart.llm.url_filter import ALLOW, BLOCK, fit_addresses, judge_urls

SCHEMA = "page_id bigint, url string, host string, rule int"


def judged(spark, urls, rules=None):
    pages = spark.createDataFrame([(k, url, "other", 1) for k, url in enumerate(urls)], SCHEMA)
    return {r.page_id: r for r in judge_urls(pages, rules).collect()}


def test_parts_and_rules(spark):
    cases = [  # address, host, path, rule
        ("https://a.COM/x?y", "a.com", "/x", "com/"),
        ("https://example.com/en/1#top", "example.com", "/en/1", "example.com/en/"),
        ("http://m.Example.com/en/1", "m.example.com", "/en/1", "example.com/en/"),
        ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/"),
        ("http://a.www.example.com/en/", "a.www.example.com", "/en/", "www.example.com/en/"),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/"),
        ("http://example.com", "example.com", "", None),
        ("http://example.com?a=/en/", "example.com", "", None),
        ("http://x.net/es/http://y.com/", "x.net", "/es/http://y.com/", "net/es/"),
        ("http://x.net/es", "x.net", "/es", None),
        ("://com/\n/a?", "com", "/\n/a", "com/"),
        ("no address", "", "", None), ("", "", "", None), (None, "", "", None),
        ("http://x.org/" + "a" * 300_000, "x.org", "/" + "a" * 300_000, None)]
    found = judged(spark, [case[0] for case in cases])
    for k, (_, host, path, rule) in enumerate(cases):
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        assert found[k].verdict in (ALLOW, BLOCK)
        if rule:
            assert found[k].verdict == dict(url_filter.RULES)[rule]
    assert found[12].verdict == found[14].verdict == ALLOW
    assert judged(spark, []) == {}


def test_unruled_addresses_follow_the_models(spark):
    draw = random.Random(3)
    word = lambda letters: "".join(draw.choice(letters) for _ in range(9))
    good, bad = [lambda host: f"http://{host}/{word('abcde')}", lambda host: f"http://{host}/{word('vwxyz')}"]
    urls = [make(host) for host in ("good.com", "none.org") for make in [good] * 200] + [
        make(host) for host in ("bad.com", "none.org") for make in [bad] * 200]
    found = judged(spark, urls, [("good.com/", ALLOW), ("bad.com/", BLOCK)])
    right = [found[k].verdict == (ALLOW if k < 400 else BLOCK) for k in range(800)]
    assert np.mean(right) > 0.98
    assert {r.verdict for r in judged(spark, urls, [("bad.com/", BLOCK)]).values() if not r.rule} == {ALLOW}


def test_scores_are_those_of_single_characters(monkeypatch):
    """A score is the mean of log-likelihood differences, however the addresses are cut for the computation."""
    model = fit_addresses([b"aab", b"abab", b"ba"] * 4, [b"ccb", b"cb", b"bcc"] * 4)

    def chance(kind, text, at):
        p = 1 / 256
        for length in range(1, url_filter.ORDER + 2):
            count = lambda gram: next((c[kind] for g, c in zip(model.grams[len(gram) - 1], model.counts[len(gram) - 1])
                                       if g == int.from_bytes(gram, "big")), 0)
            gram = text[at + 1 - length:at + 1]
            context = count(gram[:-1]) if length > 1 else model.counts[0][:, kind].sum()
            p = (count(gram) + url_filter.PRIOR * p) / (context + url_filter.PRIOR)
        return p

    addresses = [b"abc", b"", b"cab" * 20]
    plain = []
    for address in addresses:
        text = url_filter.START + address + url_filter.END
        steps = [np.log(chance(0, text, at) / chance(1, text, at)) for at in range(len(url_filter.START), len(text))]
        plain.append(np.mean(steps) - model.threshold)
    assert model.scores(addresses) == pytest.approx(plain)
    monkeypatch.setattr(url_filter, "CHUNK", 7)
    assert model.scores(addresses) == pytest.approx(plain)
