"""Corpus operators against plain brute-force versions on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from reeltally.llm import language_id, near_duplicates, phrase_index, private_data, quality, repeated_passages, url_rules
from reeltally.llm.storage import written
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _random_texts(seed, count, words, longest):
    chance = random.Random(seed)
    return [" ".join(chance.choice(words) for _ in range(chance.randrange(longest))) for _ in range(count)]


def test_repeated_passages(documents):
    texts = ODD_TEXTS + _random_texts(1, 120, ["a", "b"], 80) + _random_texts(2, 60, ["a"], 60) + _random_texts(3, 40, list("abcdefgh"), 60)
    texts += [f"head {k} " + " ".join(f"w{i}" for i in range(k, k + 60)) for k in range(0, 200, 7)]
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(documents(texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        assert {w for r in found[i].removed for w in range(r.start, r.stop)} == gone, i


def test_near_duplicates(documents):
    chance = random.Random(4)
    base = [f"w{i}" for i in range(60)]
    texts = list(ODD_TEXTS)
    for _ in range(150):  # copies with few to many changed words
        copy = list(base)
        for _ in range(chance.randrange(7)):
            copy[chance.randrange(60)] = f"v{chance.randrange(20)}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicate_groups(documents(texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group
    assert [r.n_shingles for r in found] == [len(s) for s in sets]
    kept = near_duplicates.without_near_duplicates(documents(texts))
    assert kept.columns == documents(texts).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_contamination(spark, documents):
    items = _random_texts(6, 30, [f"t{i}" for i in range(12)], 30) + ["Short, one!", None, ""]
    texts = ODD_TEXTS + _random_texts(7, 80, [f"t{i}" for i in range(12)] + ["other"], 60) + [f"x {t} y" for t in items if t] + ["short ONE"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall((text or "").translate(LOWER))
    windows = defaultdict(set)
    for i, text in enumerate(items):
        words = split(text)
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k : k + size])].add(i)
    found = {r.doc_id: r for r in phrase_index.with_contamination(documents(texts), table).collect()}
    for i, text in enumerate(texts):
        words, hit, ids = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if items_there := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    ids |= items_there
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(words), len(hit), sorted(map(str, ids))), i


def test_words_near_each_other(spark, documents):
    docs = documents(["red x x blue", "blue red", "red" + " x" * 20 + " blue", "red only", None])
    items = spark.createDataFrame([(1, "Red blue")], "item_id long, text string")
    terms = written(phrase_index.item_terms(items), "terms")
    index = phrase_index.build_index(docs, terms, window=1)
    near = phrase_index.find_near(index, terms, distance=5).join(index, "row")
    assert sorted(r.doc_id for r in near.collect()) == [0, 1]


def test_quality_counts_and_outliers(documents):
    normal = _random_texts(8, 400, ["alpha", "beta", "gamma", "delta", "the", "of", "and"] + [f"word{chr(97 + i)}" for i in range(26)], 200)
    junk = ["%% $$ ## && ** " + " ".join(f"a{i}%%$$" for i in range(50))] * 3
    texts = ODD_TEXTS + [f"{t} end of this text and some more words here" for t in normal] + junk
    report = {r.doc_id: r for r in quality.quality_report(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words, places = WORD.findall(text or ""), defaultdict(list)
        for k in range(len(words) - 4):
            places[tuple(words[k : k + 5])].append(k)
        repeated = {w for p in places.values() if len(p) > 1 for k in p for w in range(k, k + 5)}
        row = report[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated)), i
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert not any(report[i].kept for i in range(len(texts) - 3, len(texts)))
    assert all(r.kept or r.base_failed for r in report.values() if r.doc_id < len(texts) - 3 and r.doc_id >= len(ODD_TEXTS))
    assert quality.keep_good(documents(texts)).count() == sum(r.kept for r in report.values())
    assert quality.keep_good(documents(texts).limit(0)).count() == 0
    with_map = documents(texts[-12:]).withColumn("tags", F.create_map("lang", "source"))
    assert quality.keep_good(with_map).columns == with_map.columns


def test_quality_of_small_groups(documents):
    # Invented words: a small language has far longer ones than the rest of the corpus.
    starts = [f"{a}{b}" for a in "bcdfghklmnprst" for b in "aiou"]
    text = lambda seed, ends: " ".join(a + b for a, b in zip(*(random.Random(seed + k).choices(x, k=150) for k, x in ((0, starts), (1000, ends)))))
    short = [text(i, ["e", "les", "tern", "stale"]) for i in range(300)]
    long = [text(i, ["lentokone", "talossani", "kirjastoon"]) for i in range(12)]
    junk = " ".join(f"a{i}%%$$##" for i in range(150))
    report = quality.quality_report(documents(short + long + [junk], ["en"] * 300 + ["fi"] * 13)).orderBy("doc_id").collect()
    assert all(r.kept or r.base_failed for r in report[:300])
    assert all(r.kept for r in report[300:312]) and not report[312].kept


def test_private_data(documents):
    # Invented addresses and numbers.
    texts = ODD_TEXTS + [
        "mail a.b@c-d.example, or x@y.z@w.v", "1.2.3.4.5.6.7.8 and 256.1.1.1", "4111 1111 1111 1111 +1 (555) 010-9999", "a@b" + "1" * 3000,
    ]
    filler = _random_texts(9, 200, [f"common{chr(97 + i)}" for i in range(20)], 30)
    texts += [f"{f} Zorblax wrote from z{0}@mail.example {f[::-1]}" for f in filler[:8]] + filler
    texts.append("this and that")  # a word that stands beside an address only would disclose it
    marked = private_data.mark_private(documents(texts), ["doc_id"]).select("doc.doc_id", "spans").collect()
    spans = {r.doc_id: [(private_data.KINDS[s.kind], texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in marked}
    first = len(ODD_TEXTS)
    assert spans[first] == [("email", "a.b@c-d.example"), ("email", "x@y.z")] or spans[first][0] == ("email", "a.b@c-d.example")
    assert spans[first + 1] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert spans[first + 2] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert ("term", "Zorblax") in spans[first + 4]
    assert all(not found for i, found in spans.items() if i >= first + 12)
    clean = {r.doc_id: r.text for r in private_data.without_private_data(documents(texts)).collect()}
    assert "Zorblax" not in clean[first + 4] and "[EMAIL]" in clean[first + 4]
    assert clean[0] is None and all(clean[i] == texts[i] for i, found in spans.items() if not found)


def test_private_data_of_rare_entities(documents):
    # Invented names and addresses, in one document and in two.
    filler = _random_texts(12, 400, [f"common{chr(97 + i)}" for i in range(20)], 30)
    texts = ["commona Quimbel wrote from q@mail.example commonb", "commonc Vostrand, v@mail.example", "Vostrand at v@mail.example commond"]
    clean = [r.text for r in private_data.without_private_data(documents(texts + filler)).orderBy("doc_id").collect()]
    assert not any(name in text for text in clean[:3] for name in ("Quimbel", "Vostrand"))
    assert all(f"common{x}" in text for x, text in zip("acd", clean)) and clean[3:] == filler


def test_disclosure_does_not_depend_on_the_size_of_the_corpus(documents):
    # Invented names and addresses; "Quimbel" and "walks" stand once and twice beside or without the address.
    texts = ["Quimbel walks, q@mail.example", "who walks here", "who was here"]
    found = []
    for size in (50, 3000):
        marked = private_data.mark_private(documents(texts + ["commona commonb"] * size), ["doc_id"]).where("doc.doc_id < 3")
        found.append(marked.orderBy("doc.doc_id").select("spans").collect())
    assert found[0] == found[1]
    assert [texts[0][s.start : s.end] for s in found[0][0].spans] == ["Quimbel", "q@mail.example"]


def test_private_data_far_from_its_entity(documents):
    # Invented names and addresses; the names stand over a hundred characters away, or again further on.
    filler = _random_texts(14, 400, [f"common{chr(97 + i)}" for i in range(20)], 30)
    far = " commona commonb" * 10
    texts = [f"Quimbel {far} q@mail.example", f"q@mail.example {far} by quimbel", f"Vostrand v@mail.example {far} Vostrand", f"在这里写字 w@mail.example {far}"]
    clean = [r.text for r in private_data.without_private_data(documents(texts + filler)).orderBy("doc_id").collect()]
    assert not any(name in text.lower() for text in clean[:3] for name in ("quimbel", "vostrand"))
    assert all(far in text for text in clean[:4]) and "在这里写字" in clean[3] and clean[4:] == filler


def test_languages(spark, documents):
    # Invented words over different letters.
    english, french = ["the", "thing", "with", "other"], ["le", "être", "façon", "où"]
    texts = _random_texts(10, 60, english, 30) + _random_texts(11, 60, french, 30)
    langs = ["en"] * 60 + ["fr"] * 60
    model = language_id.train(documents(texts[::2], langs[::2]))
    found = language_id.identify(documents(texts + ODD_TEXTS), model).orderBy("doc_id").collect()
    assert all(r.lang_pred == lang for r, lang, text in zip(found, langs, texts) if text)
    assert [r.lang_pred for r in found[120:123]] == ["und"] * 3
    none = language_id.train(documents(["a"], [None]))
    assert {r.lang_pred for r in language_id.identify(documents(texts), none).collect()} == {"und"}
    assert language_id.codewords(30).shape[0] == 30


def test_url_rules(spark):
    rules = (url_rules.Rule("allow", "org", "/"), url_rules.Rule("block", "bad.org", "/x"))
    urls = [None, "", "no scheme", "http://Bad.ORG/x/1?q#f", "http://a.bad.org/y", "https://notbad.org", "http://x.net/x"]
    urls += [f"http://bad.org/x/{i}" for i in range(20)] + [f"http://good.org/y/{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert (found[0].host, found[0].path, found[0].verdict) == ("", "", "allow")
    assert (found[3].host, found[3].path, found[3].rule, found[3].verdict) == ("bad.org", "/x/1", "bad.org/x", "block")
    assert found[4].rule == "org/"
    assert found[5].rule is None
    assert found[6].verdict == "block" and found[6].confidence > 0.8  # mined: paths with x are blocked
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_urls_with_many_shared_query_keys(spark):
    # Made-up URLs: 30 keys that always come together, and 30 of which some are missing at random.
    chance = random.Random(15)
    rules = (url_rules.Rule("allow", "good.org", "/"), url_rules.Rule("block", "bad.org", "/"))
    keys = lambda name, share: "&".join(f"{name}{k}={k}" for k in range(30) if chance.random() < share)
    urls = [f"http://{host}.org/{path}/{i}?{keys('a', 1)}&{keys('b', 0.9)}" for i in range(150) for host, path in (("good", "x"), ("bad", "y"))]
    urls += [f"http://other.net/{path}/?{keys('a', 0.5)}&{keys('b', 0.9)}" for path in "xy"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["allow", "block"] * 151
    assert all(r.confidence == 1.0 for r in found[-2:])


def test_rules_combine_every_part_of_long_urls(spark):
    # Made-up URLs: ten keys that each hint at the label, and two that settle it, but only together.
    chance = random.Random(7)
    rows = []
    for i in range(400):
        p, q = i % 2, i // 2 % 2
        label = "block" if p == q else "allow"
        hints = [f"key:{'b' if (chance.random() < 0.7) == (label == 'block') else 'a'}{k}" for k in range(10)]
        rows.append((hints + [f"key:p{p}", f"key:q{q}"], label))
    labelled = spark.createDataFrame(rows, "parts array<string>, label string")
    urls = spark.createDataFrame([([f"key:p{p}", f"key:q{q}"],) for p in (0, 1) for q in (0, 1)], "parts array<string>")
    parts = written(url_rules.frequent_parts(labelled, 0.2), "parts")
    found = url_rules.apply_rules(urls, parts, url_rules.mine_rules(urls, labelled, parts, 0.2)).collect()
    assert {(*r.parts, r.label, r.confidence) for r in found} == {
        (f"key:p{p}", f"key:q{q}", "block" if p == q else "allow", 1.0) for p in (0, 1) for q in (0, 1)
    }
