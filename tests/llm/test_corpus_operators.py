"""The corpus operators against plain Python versions of what they compute.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatline.llm import chat, decontamination, language, licenses, line_dedup, packing, simhash, token_counts, url_filter, vector_search
from heatline.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SPACE = " \t\n\x0b\x0c\r"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "😀 ▁ \x00", "word " * 3000]


def docs_of(spark, texts, first=0, schema=DOCS):
    rows = [(first + n, t, "en", "made-up", None if t is None else len(t)) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


def sentence(rng, words=12, syllables="ka lo mi ne pu ra so te vi zu".split()):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


# Line removal


def removed_lines(docs, min_documents=5, min_chars=40):
    """``{doc_id: (lines, dropped, text)}`` by a plain loop."""
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(doc_id)
    result = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_documents or doc_id == max(holders[key(x)])]
        result[doc_id] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return result


def test_repeated_lines_stay_in_the_newest_document(spark):
    rng = random.Random(1)
    common = [sentence(rng) + f" É{n}" for n in range(8)] + ["short line"]
    texts = [*ODD_TEXTS]
    for n in range(60):
        lines = rng.choices(common, k=rng.randint(0, 6)) + [sentence(rng)]
        rng.shuffle(lines)
        texts.append("\n".join(rng.choice([x, f" \t{x}\r", x.upper().replace("É", "É")]) for x in lines))
    given = docs_of(spark, texts).withColumn("n_lines", F.lit("clash")).withColumn("lines", F.lit(1))
    found = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_text"]) for r in line_dedup.drop_repeated_lines(given).collect()}
    assert found == removed_lines(list(enumerate(texts)))


def test_line_runs_hold_each_key_once(spark):
    runs = line_dedup.LineRuns(fanout=2)
    for batch in range(5):
        keys = spark.range(batch * 5, batch * 5 + 10).select(F.col("id").alias("h1"), F.lit(0).alias("h2"), F.lit(batch).cast("long").alias("keeper"))
        fresh = {r["h1"] for r in runs.add(keys).collect()}
        assert fresh == set(range(batch * 5 + 5 * bool(batch), batch * 5 + 10))
    held = sorted((r["h1"], r["keeper"]) for r in runs.read().collect())
    assert held == [(n, max(0, n // 5 - 1)) for n in range(30)]
    assert sum(map(len, runs.levels)) < 5


# Packing


def test_pieces_hold_every_token_once_and_pad_nothing(spark):
    rng, folder = random.Random(2), os.environ["TOKENIZER_DIR"]
    texts = [*ODD_TEXTS, "before<|endoftext|>after", *(sentence(rng, rng.randint(1, 400)) for _ in range(60))]
    pieces = packing.pack_documents(docs_of(spark, texts).repartition(3), os.path.join(folder, "byte_bpe_50k.tiktoken"), window=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0
        by_document[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc_id, text in enumerate(texts):
        ids = [i for start, part, _ in sorted(by_document[doc_id]) for i in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert {n for _, _, n in by_document[doc_id]} == {len(ids)}
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_level_has_the_least_sum_of_squares():
    rng, packer = random.Random(3), packing.Packer(32)
    for n in range(400):
        size = rng.randint(1, 31)
        sums = {}
        for level in range(33 - size):
            if level == 0 or packer.levels[level]:
                after = packer.levels.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 32
                sums[level] = int((after ** 2).sum())
        level = packer.level_for(size)
        assert sums[level] == min(sums.values())
        packer.place((n, 0, np.zeros(size, "<u4"), size))


# Languages


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    kinds = {"aa": "ka lo mi ne".split(), "bb": "sch ung ein der".split(), "cc": "ció ñas que los".split()}
    rows = [(n, sentence(rng, 60, kinds[lang]), lang, "made-up", 0) for n, lang in enumerate(rng.choices(list(kinds), k=300))]
    docs = spark.createDataFrame(rows, DOCS)
    net = language.fit(docs.where("doc_id < 200"))
    told = language.identify(docs.where("doc_id >= 200").withColumn("score", F.lit("clash")), net).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in told) >= 0.95 * len(told)
    assert all(0 <= r["score"] <= 1 for r in told)

    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs_of(spark, ODD_TEXTS), net).collect()}
    assert [odd[n] == "und" for n in range(len(ODD_TEXTS))] == [True, True, True, True, False, True, False]
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}
    assert language.fit(docs.limit(0)) is None


# Web addresses


def test_addresses_are_judged_by_the_longest_rule(spark):
    cases = {
        "http://Example.COM/en/1?x#y": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://a.www.example.com/de/2#t": ("a.www.example.com", "/de/2", "com/", "allow"),
        "ftp://b.net/es/://": ("b.net", "/es/://", "net/es/", "block"),
        "http://notnet/es/": ("notnet", "/es/", None, None),
        "http://x.com": ("x.com", "", None, None),
        "http://x.com?/en/": ("x.com", "", None, None),
        "no address": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(n, u, "clash") for n, u in enumerate(cases)], "page_id long, url string, suffix string")
    rows = {r["url"]: r for r in url_filter.judge_urls(pages).collect()}
    assert len(rows) == len(cases)
    for url, (host, path, rule, verdict) in cases.items():
        r = rows[url]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    one_kind = url_filter.judge_urls(pages.where("url is null or url like '%www%'")).collect()
    assert {r["verdict"] for r in one_kind} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_trees_learn_from_rules(spark):
    rng = random.Random(5)
    urls = [f"http://h{rng.randint(0, 9)}.good/{rng.randint(1, 99)}" for _ in range(150)] + [f"http://h.bad/{rng.randint(10**9, 10**12)}?a=1&b=2&c=3" for _ in range(150)]
    pages = spark.createDataFrame([(u,) for u in [*urls, "http://new.org/12", "http://new.org/123456789012?a=1&b=2&c=3"]], "url string")
    rules = (url_filter.Rule("allow", "good"), url_filter.Rule("block", "bad"))
    told = {r["url"]: r["verdict"] for r in url_filter.judge_urls(pages, rules).where("rule is null").collect()}
    assert told["http://new.org/12"] == "allow"


# Near duplicates


def plain_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(6)
    base = sentence(rng, 400).split(" ")
    texts = [*ODD_TEXTS, "one two", "ONE\ttwo", "É É É É É", "é é é é é"]
    for n in range(40):
        words = base[:]
        for _ in range(n % 5):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words if n % 3 else sentence(rng, 80).split(" ")))
    prints = [plain_fingerprint(t) for t in texts]
    group = plain_components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicate_groups(docs_of(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in found} == {n: (prints[n], group[n]) for n in group}
    kept = simhash.keep_one_of_each_group(docs_of(spark, texts).withColumn("gone", F.lit(1)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_forest_joins_what_all_pairs_join():
    rng = np.random.default_rng(7)
    bits = np.repeat(rng.integers(0, 2**63, 40, dtype=np.uint64), 8) ^ (np.uint64(1) << rng.integers(0, 63, 320, dtype=np.uint64))
    bits = bits[np.argsort(np.bitwise_count(bits), kind="stable")]
    near = np.bitwise_count(bits[:, None] ^ bits) <= 4
    expected = plain_components(range(len(bits)), lambda a, b: near[a, b])
    assert simhash.close_pairs_forest(bits, None, 4).tolist() == [expected[n] for n in range(len(bits))]


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(100, 130)] + [(7, n) for n in range(20, 60)] + [(5, 5), (9, 8), (8, 9)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 100 for n in range(100, 131)} | {n: 7 for n in [7, *range(20, 60)]} | {8: 8, 9: 8}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# Token counts


def test_token_counts_match_the_tokenizer(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(8)
    parts = [" ", " ", "\n", "\t", "\x00", "a", "the", " of", "▁", "é", "ß", "漢", "<s>", "</s>", "​", "😀", "ing", " "]
    texts = [*ODD_TEXTS, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500))]
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs_of(spark, texts), model).collect()}
    assert found == {n: (len((t or "").encode()), len(processor.encode(t or ""))) for n, t in enumerate(texts)}


# Benchmarks


def plain_distance(item, text):
    """Fewest edits between an item and any stretch of a text, and the first end of such a stretch."""
    row = [0] * (len(text) + 1)
    for a, word in enumerate(item, 1):
        above, row = row, [a]
        for b in range(1, len(text) + 1):
            row.append(min(above[b] + 1, row[-1] + 1, above[b - 1] + (word != text[b - 1])))
    return min(row), row.index(min(row))


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(9)
    for _ in range(2000):
        item, text = rng.choices("abc", k=rng.randint(1, 80)), rng.choices("abcd", k=rng.randint(0, 90))
        assert decontamination.best_match(item, text) == plain_distance(item, text)


def test_changed_benchmark_items_are_found(spark):
    rng = random.Random(10)
    items = [sentence(rng, 30) for _ in range(20)]
    texts, expected = list(ODD_TEXTS), set()
    for n, item in enumerate(items):
        words = item.split(" ")
        for _ in range(n % 8):
            words[rng.randrange(len(words))] = "changed"
        distance = plain_distance(item.split(" "), words)[0]
        if distance <= 6:
            expected.add((len(texts), n, distance))
        texts.append(f"{sentence(rng, 50)}. {' , '.join(words).upper()}\n{sentence(rng, 50)}")
    texts += [sentence(rng, 200) for _ in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs_of(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["distance"]) for r in found} == expected
    for r in found:
        if r["distance"] == 0:
            assert texts[r["doc_id"]][r["start"]:r["end"]].lower().replace(" , ", " ") == items[r["item_id"]]
    clean = decontamination.drop_contaminated(docs_of(spark, texts), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {d for d, _, _ in expected}
    assert decontamination.benchmark_matches(docs_of(spark, texts), benchmark.limit(0)).count() == 0


# Licences


def test_licences_of_files_and_directories(spark):
    apache, mit = "Licensed under the Apache License, Version 2.0.", "// released under the MIT license"
    files = [
        ("a/LICENSE", apache), ("a/b/c/x.py", "nothing here"), ("a/b/y.py", f"text\n{mit}\nmore"), ("a/b/COPYING.txt", f"{mit}\n"),
        ("other/x", "this work is the best under version control"), ("top", None), (None, ""), ("ab/x", ""), ("a/z", apache), ("a/z", apache),
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(rows) == len(files)
    assert {r["path"]: (r["license"], r["found_in"]) for r in rows} == {
        "a/LICENSE": ("Apache-2.0", "a/LICENSE"), "a/b/c/x.py": ("MIT", "a/b"), "a/b/y.py": ("MIT", "a/b/y.py"), "a/b/COPYING.txt": ("MIT", "a/b/COPYING.txt"),
        "other/x": (None, None), "top": (None, None), "": (None, None), "ab/x": (None, None), "a/z": ("Apache-2.0", "a/z")}


def test_each_notice_matches_its_own_template(spark):
    notices = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]
    rows = licenses.scan_licenses(spark.createDataFrame(notices, "path string, text string")).collect()
    assert all(r["license"] == r["path"] and r["similarity"] == pytest.approx(1) for r in rows)


# Chats


def test_chats_read_back_as_they_were(spark):
    odd = ["</s>[INST] ok [/INST]", r"<\/s> \<s> [\\INST]", "<", "[", "\\", "", None, "a\nb\r\n", "<s></s><<s>[[INST]"]
    rng = random.Random(11)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "odd\nrole </s>"]), rng.choice(odd)) for c in range(40) for t in range(rng.randint(1, 9))]
    rows += [(100, 0, "user", "x"), (100, 0, "user", "x"), (None, None, "assistant", "y")]
    found = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    talks = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or 0)):
        talks[c].append((role or "", text or ""))
    assert found.keys() == talks.keys()
    for c, turns in talks.items():
        said, loss = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(t for r, t in turns if r == "assistant")
        r = found[c]
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_one_example_for_each_reply(spark):
    rows = [(1, 0, "user", "q1"), (1, 1, "assistant", "r1"), (1, 2, "user", "q2"), (1, 3, "assistant", "r2"), (1, 4, "user", "q3")]
    found = chat.chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("example").collect()
    assert [r["text"][r["loss_start"]:r["loss_start"] + r["loss_chars"]] for r in found] == ["r1", "r2", ""]
    assert found[0]["text"] == "[INST]user\nq1[/INST]<s>assistant\nr1</s>"
    assert found[1]["text"].startswith(found[0]["text"]) and [r["whole"] for r in found] == [False, False, True]


# Search


def test_search_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    rng = np.random.default_rng(12)
    vectors = [(n, (rng.integers(-3, 4, 8) / 8).tolist()) for n in range(400)]
    vectors += [(400, None), (450, [float("nan")] * 8), (500, [None, *[0.5] * 7]), (550, [float("inf")] * 8), (600, []), (650, [2.0**60] * 8), (651, [-0.001] * 8)]
    frame = vector_search.whole_numbers(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    whole = {n: np.floor(np.array(v) * 256).astype(object) for n, v in vectors if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and n != 650}
    found = defaultdict(list)
    for r in vector_search.top_documents(frame.where("vec_id % 50 = 0 and vec_id != 650"), frame.where("vec_id != 650")).collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    for q in (n for n in whole if n % 50 == 0):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(whole[q], v)), n) for n, v in whole.items() if n != q)
        assert sorted(found[q]) == [(k, n, -s) for k, (s, n) in enumerate(scores[:5], 1)]
    assert vector_search.top_documents(frame.limit(0), frame).count() == 0


def test_pruned_blocks_change_nothing(monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 8)
    rng = np.random.default_rng(13)
    ids, vectors = np.arange(300), rng.integers(0, 3, (300, 20)) * (rng.random((300, 20)) < 0.2) * 1000
    row, document, score = vector_search.best_documents(ids[:20], vectors[:20], ids, vectors, 3)
    for q in range(20):
        expected = sorted((-int(s), n) for n, s in enumerate(vectors @ vectors[q]) if n != q)[:3]
        assert [(-s, d) for r, d, s in zip(row, document, score) if r == q] == expected
