import random

import pytest

from feedlake.llm.url_filter import END, ORDER, UrlRule, filter_urls, gram_scores, text_grams

RULES = [UrlRule("net", "/", False), UrlRule("example.net", "/en/", True), UrlRule("example.com", "/de/", False), UrlRule("org", "/fr/", True)]
SCHEMA = "page_id long, url string, rule int"


def test_rules_and_parts(spark):
    cases = {
        "http://WWW.Example.NET/en/1?x=/fr/": ("www.example.net", "/en/1", "example.net/en/", True),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", False),
        "//a.net/": ("", "", None, True),
        "http://a.net": ("a.net", "", None, True),
        "x://y://z.org/fr/#a": ("y:", "//z.org/fr/", None, True),
        "https://É.org/fr/": ("É.org", "/fr/", "org/fr/", True),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, True),
        "https://a.example.com/de/\n?": ("a.example.com", "/de/\n", "example.com/de/", False),
        "": ("", "", None, True),
    }
    rows = [(i, url, 0) for i, url in enumerate(cases)] + [(50, None, 0), (None, "", 0), (None, "", 0)]
    found = sorted(filter_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect(), key=lambda r: (r.page_id is None, r.page_id))
    wanted = list(cases.values())
    assert [(r.host, r.path, r.rule) for r in found] == [w[:3] for w in wanted] + [("", "", None)] * 3
    assert all(r.allow == w[3] for r, w in zip(found, wanted, strict=False) if w[2])
    assert filter_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0


def test_models_tell_unruled_urls_apart(spark):
    """Made-up hosts: blocked ones speak of prizes, allowed ones of gardens."""
    rng = random.Random(9)
    word = {True: ["rose", "tulip", "garden", "soil"], False: ["casino", "prize", "winbig", "bonus"]}
    name = lambda good: "-".join(rng.choice(word[good]) for _ in range(3)) + str(rng.randint(1, 99))
    rows = [(i, f"http://{name(i % 2 == 0)}.{'org/fr/' if i % 2 == 0 else 'net/'}{name(i % 2 == 0)}", 0) for i in range(3000)]
    rows += [(i, f"http://{name(i % 2 == 0)}.com/{name(i % 2 == 0)}", 0) for i in range(3000, 4000)]
    found = [r for r in filter_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect() if r.rule is None]
    assert sum(r.allow == (r.page_id % 2 == 0) for r in found) >= 0.95 * len(found) == 950


def plain_prediction(texts, context, character):
    """Probability of a character after a context, by plain counts of strings; "^" stands before a text and "$" at its end."""
    texts = ["^" * ORDER + text + "$" for text in texts]
    places = [(text, at) for text in texts for at in range(ORDER, len(text))]
    predicted = 1 / 257
    for order in range(ORDER + 1):
        before = context[len(context) - order :]
        after = [text[at] for text, at in places if text[at - order : at] == before]
        predicted = (after.count(character) + 2 * predicted) / (len(after) + 2)
    return predicted


def test_predictions_equal_plain_counts_and_add_up(spark):
    allowed, blocked = ["abcabcabd", "abc", "abc", "é"], ["cab", ""]
    code = {"^": 0, "$": END} | {chr(b): b + 1 for b in range(128) if chr(b) not in "^$"}
    number = lambda gram: sum(code[c] << 9 * (ORDER - i) for i, c in enumerate(gram))
    rows = [(gram, allow, 1) for allow, texts in ((True, allowed), (False, blocked)) for grams in text_grams(texts) for gram in grams.tolist()]
    learned = spark.createDataFrame(rows, "gram long, allow boolean, times long")
    contexts = ["^^^^^", "^^abc", "bcabc", "zzzzz", "^^^^a"]
    everything = [sum(code[c] << 9 * (ORDER - i) for i, c in enumerate(context)) + symbol for context in contexts for symbol in range(1, END + 1)]
    found = {r.gram: r for r in gram_scores(learned, spark.createDataFrame([(g,) for g in everything], "gram long")).collect()}
    for context in contexts:
        for character in "abcdz$":
            row = found[number(context + character)]
            # The plain model counts letters, of which only "é" is two bytes.
            assert row.allowed == pytest.approx(plain_prediction(["abcabcabd", "abc", "abc", "\x00\x01"], context, character))
            assert row.blocked == pytest.approx(plain_prediction(blocked, context, character))
        start = number(context + "^")
        assert sum(found[start + symbol].allowed for symbol in range(1, END + 1)) == pytest.approx(1)
