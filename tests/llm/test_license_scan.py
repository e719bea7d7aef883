import random
import re

from feedlake.llm.license_scan import NAMING_WORDS, PHRASES, TEMPLATES, TemplateIndex, scan_licenses
from made_texts import prose


def words_of(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def phrases_in(words: list[str]) -> list[tuple[int, str]]:
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return sorted(places)


def best_shares(words: list[str], percent: int) -> dict[str, float]:
    best = {}
    for label, template in TEMPLATES.items():
        wanted, span = set(template.split()), len(template.split())
        blocks = [wanted & set(words[i : i + span]) for i in range(len(words))]
        share = max((len(b) / len(wanted) for b in blocks if b.issuperset(NAMING_WORDS[label].split())), default=0)
        if 100 * share >= percent:
            best[label] = share
    return best


def license_texts() -> list[str]:
    """Made-up texts with whole, shortened and changed notices."""
    rng = random.Random(5)
    texts = ["CC-BY, cc by CC  BY.", "cc", "All rights reserved. ALL RIGHTS\nreserved", "general public general public license", "the " * 300]
    for template in TEMPLATES.values():
        for missing in range(5):
            words = template.upper().split()
            for _ in range(missing):
                words[rng.randrange(len(words))] = rng.choice(["the", "zzz", "of"])
            texts.append(f"{prose(rng, rng.randint(0, 30))} {'; '.join(words)} {prose(rng, rng.randint(0, 5))}")
    return texts


def test_phrases_and_templates_equal_brute_force(spark, odd_docs):
    made = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(license_texts())], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text", "spans").unionByName(made, allowMissingColumns=True)
    got = sorted(((r.doc_id, r.n_words, [tuple(p) for p in r.phrases], {m.label: m.share for m in r.matches}, r.score) for r in scan_licenses(docs).collect()), key=str)
    expected = []
    for row in docs.collect():
        words = words_of(row.text)
        places, shares = phrases_in(words), best_shares(words, 80)
        expected.append((row.doc_id, len(words), places, dict(sorted(shares.items())), 1.0 if places else max(shares.values(), default=0.0)))
    assert got == sorted(expected, key=str)
    assert sum(bool(e[3]) for e in expected) > 15


def test_the_rarest_words_are_the_key():
    index = TemplateIndex({"x": "the license of zebra"}, {b"the": 9, b"of": 8, b"license": 2, b"zebra": 1}, 75)
    assert index.rare == {b"zebra", b"license"}


def test_every_copy_of_a_notice_is_found():
    index = TemplateIndex(TEMPLATES, {}, 80)
    notice, gap = TEMPLATES["bsd"].encode().split(), [b"word"] * 40
    blocks = index.matches(gap + notice + gap + notice[:-1] + gap)["bsd"]
    assert [round(share, 2) for share, _, _ in blocks] == [1.0, 0.92]
    assert all(start <= at < end for (_, start, end), at in zip(blocks, (45, 99), strict=True))


def test_a_notice_of_another_license_does_not_match():
    index = TemplateIndex(TEMPLATES, {}, 80)
    assert index.matches(b"released under the apache license".split()) == {}
    assert index.matches(b"licensed under cc by 4 0".split()) == {}
    assert list(index.matches(b"released under the mit license".split())) == ["mit"]
