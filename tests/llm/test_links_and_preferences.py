"""Host verdicts and preference formatting on made-up rows."""

from __future__ import annotations

import pytest

from roadlens.llm import links as link_graph
from roadlens.llm.links import judge_pages
from roadlens.llm.preferences import conversations, format_preferences

RULES = {"net/": "block", "good.net/en/": "allow", "org/fr/": "allow"}


def test_rules_come_first_and_links_decide_the_rest(spark):
    def page(url, *links):
        return url, "".join(f'<a href="{link}">x</a>' for link in links), "extra"

    rows = [page("https://GOOD.net/en/1?x", "https://liked.com/", "https://liked.com/2"), page("http://bad.net/1"),
            page("http://liked.com/a"), page("http://shady.com/a", "http://bad.net/1"), page("http://lonely.com#f"),
            page(None), page("no scheme"), page("http://a.b.org/fr"), page("http://a.b.org/fr/x")]
    rows.append((rows[0][0], None, None))
    pages = spark.createDataFrame(rows, "url string, html string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, RULES).collect()}
    assert got == {
        "https://GOOD.net/en/1?x": ("good.net", "/en/1", "good.net/en/", "allow"), "http://bad.net/1": ("bad.net", "/1", "net/", "block"),
        "http://liked.com/a": ("liked.com", "/a", None, "allow"), "http://shady.com/a": ("shady.com", "/a", None, "block"),
        "http://lonely.com#f": ("lonely.com", "", None, "allow"), None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://a.b.org/fr": ("a.b.org", "/fr", None, "allow"), "http://a.b.org/fr/x": ("a.b.org", "/fr/x", "org/fr/", "allow")}
    assert judge_pages(pages.limit(0), RULES).count() == 0


def test_common_turns_become_the_prompt(spark):
    # Made-up chat turns.
    ask, yes, no, more = ("user", "Is it?"), ("assistant", "Yes."), ("assistant", "No."), ("user", None)
    rows = [(1, [ask, yes, more], [ask, no], "p"), (2, [ask, yes], [ask, yes], "p"), (3, None, [ask], "p"),
            (4, [more, yes], [more, yes, more, no], None), (5, [], [], "p")]
    turns = "array<struct<role: string, text: string>>"
    pairs = spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}, prompt string")
    got = {r.id: r for r in format_preferences(pairs).collect()}
    assert got[1].prompt == "<|user|>\nIs it?<|end|>\n" and got[1].n_common == 1
    assert [(s.text, s.learned) for s in got[1].chosen] == [("<|assistant|>\nYes.<|end|>\n", True), ("<|user|>\n<|end|>\n", False)]
    assert [(s.text, s.learned) for s in got[1].rejected] == [("<|assistant|>\nNo.<|end|>\n", True)]
    assert (got[2].n_common, got[2].chosen, got[2].rejected) == (2, [], [])
    assert (got[3].n_common, got[3].prompt, got[3].chosen, len(got[3].rejected)) == (0, "", [], 1)
    assert (got[4].n_common, got[4].chosen, len(got[4].rejected)) == (2, [], 2)
    assert (got[5].prompt, got[5].chosen, got[5].rejected) == ("", [], [])


def test_turns_are_ordered_and_repeats_count_once(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, None, None, None)]
    talks = conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in talks.collect()} == {
        1: [("user", "a"), ("assistant", "b")], None: [(None, None)]}


def test_spread_equals_a_plain_version_and_reaches_far_hosts(spark):
    """A chain of 25 hosts, and a small net with a loop and a dead end."""
    edges = [("a", f"h{i}", f"h{i + 1}", 1) for i in range(25)] + [("b", "x", "y", 3), ("b", "x", "z", 1), ("b", "y", "x", 2)]
    seeds = [("a", "h0", 2), ("b", "x", 1), ("b", "z", 3), ("c", "alone", 1)]
    got = {(r.kind, r.host): r.score for r in link_graph.spread(
        spark.createDataFrame(edges, "kind string, source string, target string, links long"),
        spark.createDataFrame(seeds, "kind string, host string, weight long")).collect()}
    whole = {k: sum(w for kind, _, w in seeds if kind == k) for k in "abc"}
    start = {(k, host): w / whole[k] for k, host, w in seeds}
    scores = dict(start)
    for _ in range(25 + link_graph.ROUNDS):
        fresh = {at: (1 - link_graph.DAMPING) * s for at, s in start.items()}
        for kind, source, target, n in edges:
            share = n / sum(e[3] for e in edges if e[:2] == (kind, source))
            fresh[kind, target] = fresh.get((kind, target), 0) + link_graph.DAMPING * share * scores.get((kind, source), 0)
        scores = fresh
    assert got == pytest.approx(scores) and got["a", "h25"] > 0
