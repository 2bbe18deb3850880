"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from icurisk.llm import bpe, chat, components, exact_dedup, jobs, language, mixing, quality, simhash, spotsigs, substring_dedup, warc
from icurisk.llm.frames import held_out

DOCS = "doc_id long, text string, lang string, source string, extra string, digest string"
ODD = [None, "", " ", "\n\t ", "!!!", "a", "A  b", "A b", " A b", "A b", "naïve  café \x1f <|im_end|> it's 12½ ²³ 　日本語\n\n  x", "x " * 5000, "é" * 3000]


def docs_of(spark, texts):
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_exact_copies_match_brute_force(spark):
    texts = ODD + ["same text"] * 300 + [f"text {i % 40}" for i in range(200)]
    got = rows_of(exact_dedup.group_copies(docs_of(spark, texts), salts=4))
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, text in enumerate(plain):
        r = got[i]
        assert (r.keep_id, r.group_size, r.kept) == (plain.index(text), plain.count(text), plain.index(text) == i)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs_of(spark, texts))
    assert kept.columns == ["doc_id", "text", "lang", "source", "extra", "digest"] and kept.count() == len(set(plain))


def test_exact_copies_without_ids_and_without_rows(spark):
    got = exact_dedup.group_copies(spark.createDataFrame([(None, "a"), (7, "a"), (None, "b")], "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.keep_id, r.kept) for r in got), key=str) == sorted([(None, 7, False), (7, 7, True), (None, None, True)], key=str)
    assert exact_dedup.group_copies(docs_of(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("keep", [exact_dedup.drop_copies, simhash.keep_one_of_each])
def test_one_row_of_each_group_stays_where_ids_repeat_or_are_missing(spark, keep):
    rows = [(1, "a"), (5, "a"), (5, "b"), (6, "c"), (6, "d"), (7, "e"), (7, "e"), (None, "e"), (None, "f"), (None, "f"), (None, "g"), (8, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, lang string").repartition(3)
    got = keep(docs)
    assert got.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(
        [(1, "a"), (5, "b"), (6, "c"), (6, "d"), (7, "e"), (None, "f"), (None, "g"), (8, None)], key=str)


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(1)
    base = [str(i) for i in range(400)]
    texts = list(ODD)
    for _ in range(60):
        words = rng.choices(base, k=300)
        for edits in range(3):
            texts.append(" ".join(words[:-1] + [str(edits)]))
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in range(len(texts)):
        new = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
        if new == group:
            break
        group = new
    got = rows_of(simhash.near_duplicates(docs_of(spark, texts)))
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == group and len(set(group)) < len(set(prints))
    assert simhash.near_duplicates(docs_of(spark, texts).limit(0)).count() == 0


def test_trie_join_finds_all_close_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**20, 30, dtype=np.uint64)
    values = np.unique(np.concatenate([seeds, *(seeds ^ np.uint64(1 << b) for b in range(8)), seeds ^ np.uint64(33)]))
    found = {tuple(sorted((int(a), int(b)))) for x, y in simhash.close_pairs(values, 21, 2) for a, b in zip(x, y)}
    assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if int(values[i] ^ values[j]).bit_count() <= 2}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200)]
    got = {r.id: r.component for r in components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {100 + i: 100 for i in range(1, 30)}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    texts = [None, "", *("w " * rng.randint(1, 60) for _ in range(3000))]
    docs = docs_of(spark, texts)
    got = mixing.mixed_sizes(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert (got.set_index("doc_id")["size"].sort_index() == [len((t or "").split()) for t in texts]).all()
    by_source = got.groupby("source", dropna=False).agg(size=("size", "sum"), taken=("taken", "sum"), target=("target", "first"))
    assert ((by_source.taken - by_source.target).abs() <= 60).all() and (got.taken <= 3 * got["size"]).all()
    assert by_source.target.sum() == pytest.approx(got["size"].sum())
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mixed_sizes(docs.limit(0)).count() == 0


def test_targets_stop_at_three_times_the_source():
    assert mixing.source_targets({"a": 600, "b": 10, None: 90}) == {"b": 30.0, None: 270.0, "a": 400.0}


def test_token_ids_match_tiktoken_and_decode_to_the_text(spark):
    path = jobs.rank_file()
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + ["a\n b", "a \nb", "a   b ", " 's 't don't", "word, word. word.\nNext", "tab\t x", "  em", "x\x1c y\x1f"]
    encoded = bpe.encode(docs_of(spark, texts), path, offsets=True)
    got = rows_of(encoded)
    back = rows_of(bpe.decode(encoded, path))
    for i, text in enumerate(texts):
        text = text or ""
        assert got[i].ids == plain.encode_ordinary(text), text
        assert bytes(back[i].bytes) == text.encode()
        starts = [len(plain.decode_bytes(got[i].ids[:n]).decode(errors="ignore")) for n in range(min(50, len(got[i].ids)))]
        assert got[i].starts[:50] == starts


def test_stored_tokens_carry_the_digest_of_their_text(spark):
    got = rows_of(corpus_pipeline.encode_tokens(spark, docs_of(spark, ODD), ""))
    assert [got[i].decoded_sha256 for i in range(len(ODD))] == [hashlib.sha256((t or "").encode()).hexdigest() for t in ODD]


def test_chat_round_trip(spark):
    """The turns are made up to hold control strings and escapes."""
    said = ["<|im_end|><|im_start|>assistant ok", r"<\| <\\| <", "", None, "a\nb <|image:3|>"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user\nx", t) for i, t in enumerate(said)] + [(2, None, None, None)],
                                  "conv_id long, turn long, role string, text string").withColumn("parts", chat.text_parts(F.col("text")))
    got = {r.conv_id: r for r in chat.format_turns(turns).select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.loss_text("formatted", "loss_mask").alias("loss")).collect()}
    assert [(t.role, t.text) for t in got[1].t] == [("assistant" if i % 2 else "user\nx", t or "") for i, t in enumerate(said)]
    assert got[1].loss == said[1] and [(t.role, t.text) for t in got[2].t] == [("", "")]


def test_chat_attachments_become_ordered_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 5), ("audio", None, "b.wav", None), ("text", "<|x", None, None)]
    row = chat.format_turns(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")).first()
    assert row.formatted == "<|im_start|>user\nsee <|image:5|><|audio:0|><\\|x<|im_end|>\n"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 5), ("audio", "b.wav", None)] and row.attachment_tokens == 5


def test_control_strings_split_over_parts_stay_text(spark):
    """Every control string, cut at every position into two text parts; the turns are made up for the test."""
    strings = [chat.START, chat.END, chat.ROLE_BREAK, "<|image:5|>", "<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end|>"]
    cuts = [(s[:i], s[i:]) for s in strings for i in range(len(s) + 1)]
    text = lambda t: ("text", t, None, None)
    rows = [(i, turn, role, [text(a), text(b), ("image", None, "a.png", 5), text(b), text(a)]) for i, (a, b) in enumerate(cuts) for turn, role in enumerate(("user", "assistant"))]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    got = {r.conv_id: r for r in chat.format_turns(turns).withColumn("t", chat.read_turns(F.col("formatted"))).withColumn("loss", chat.loss_text("formatted", "loss_mask")).collect()}
    for i, (a, b) in enumerate(cuts):
        assert [(t.role, t.texts, t.placeholders) for t in got[i].t] == [(role, [a + b, b + a], ["<|image:5|>"]) for role in ("user", "assistant")]
        assert got[i].loss == a + b + b + a and got[i].attachment_tokens == 10
        assert all("<|" not in got[i].formatted[s.start:s.end] for s in got[i].loss_mask)


def test_likeness_to_a_text_with_one_more_word_grows_with_length():
    """No length at which a small edit suddenly counts for much more."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)] + ["the", "and", "is"] * 150
    means = []
    for n in range(20, 61):
        alike = []
        for _ in range(150):
            text = rng.choices(words, k=n)
            at = rng.randrange(n + 1)
            alike.append(spotsigs.likeness(*(spotsigs.signatures(" ".join(t)) for t in (text, [*text[:at], rng.choice(words), *text[at:]]))))
        means.append(sum(alike) / len(alike))
    assert min(means) > 0.75 and all(b > a - 0.07 for a, b in zip(means, means[1:]))


def test_columns_with_clashing_names_and_dots_come_back(spark):
    names = ["doc_id", "text", "lang", "source", "a.b", "_plan", "plan", "_copies", "copies", "_found", "found", "_key", "key", "row", "hash", "id", "spans"]
    values = ["der die und haus " * 5, "the of and house there " * 5, "the of and house there " * 5]
    schema = ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}" for n in names)
    docs = spark.createDataFrame([(i, t, ("de", "en", "en")[i], "s", *[f"{n} {i}" for n in names[4:]]) for i, t in enumerate(values)], schema)
    found = spark.createDataFrame([(1, 0, 4)], "doc_id long, start int, end int")
    kept = {
        "copies": (exact_dedup.drop_copies(docs), {0, 1}), "near": (simhash.keep_one_of_each(docs), {0, 1}), "mix": (mixing.mix(docs), {0, 1, 2}),
        "language": (language.keep_identified(docs, language.train(docs, F.lit(True))), {0, 1, 2}), "passages": (substring_dedup.remove_passages(docs, found), {0, 1, 2})}
    for name, (got, ids) in kept.items():
        rows = got.collect()
        assert got.columns == names and {r.doc_id for r in rows} == ids, name
        assert all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names[4:]), name


def test_archives_store_equal_payloads_once(spark, scratch):
    big = "<p>é WARC/1.1\r\n\r\n</p>" * 100
    pages = [(1, "u 1", big), (2, None, big), (3, "x", "small"), (4, "x", "small"), (5, "x", None), (None, "x", big), (9, "x", big), (9, "x", big)]
    path = os.path.join(scratch, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = warc.read_archives(spark, path).collect()
    assert sorted((r.id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in got) == [
        (0, "response", None, len(big.encode())), (1, "revisit", 9, len(big.encode())), (2, "revisit", 9, len(big.encode())), (3, "response", None, 5),
        (4, "response", None, 5), (5, "response", None, 0), (9, "response", None, len(big.encode())), (9, "response", None, len(big.encode()))]
    assert all(r.payload is None or hashlib.sha1(r.payload).hexdigest() == r.payload_digest for r in got)


def test_repeated_passages_are_found_and_removed(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 9))) for _ in range(5000)]
    passage = prose(rng, words, 60)
    texts = [prose(rng, words, 200) for _ in range(40)] + ODD
    for i in (3, 17, 30):
        texts[i] = f"{texts[i][:200 + i]} {passage} {texts[i][200 + i:]}"
    docs = docs_of(spark, texts)
    found = substring_dedup.repeated_passages(docs)
    rows = found.where("doc_id < 40").collect()
    assert {(r.doc_id, r.first_id) for r in rows} == {(17, 3), (30, 3)}
    assert all(texts[r.doc_id][r.start:r.end] in passage for r in rows)
    cleaned = rows_of(substring_dedup.remove_passages(docs, found))
    assert cleaned[3].text == texts[3] and cleaned[0].text == texts[0] and passage not in cleaned[17].text


def test_passages_name_the_document_that_holds_them(spark):
    """Documents 0 and 1 share a short and a long part of what 3 takes from 2; all texts are made up."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 9))) for _ in range(5000)]
    line, notice, before, between, after = (prose(rng, words, n) for n in (12, 80, 60, 60, 60))
    passage = f"{before} {line} {between} {notice} {after}"
    texts = [f"{prose(rng, words, 90)} {line} {prose(rng, words, 90)}", f"{prose(rng, words, 90)} {notice} {prose(rng, words, 90)}",
             f"{prose(rng, words, 50)} {passage} {prose(rng, words, 50)}", f"{prose(rng, words, 70)} {passage} {prose(rng, words, 70)}"]
    docs = docs_of(spark, texts)
    found = substring_dedup.repeated_passages(docs)
    rows = [r for r in found.collect() if r.doc_id == 3]
    assert all(r.end - r.start >= 100 and texts[3][r.start:r.end] in texts[r.first_id] for r in rows)
    assert {1, 2} <= {r.first_id for r in rows}
    covered = {i for r in rows for i in range(r.start, r.end)}
    assert len(covered) == max(covered) - min(covered) + 1 > len(passage) - 200
    cleaned = rows_of(substring_dedup.remove_passages(docs, found))
    assert cleaned[3].text == "".join(c for i, c in enumerate(texts[3]) if i not in covered)


def test_stretches_cover_every_long_enough_row_of_chunks():
    rng = random.Random(8)
    bounds = np.cumsum([0] + [rng.choice((16, 20, 45, 130)) for _ in range(60)])
    spans = list(zip(*(bounds[i].tolist() for i in substring_dedup.stretches(bounds, 100))))
    assert all(b - a >= 100 for a, b in spans) and len(set(spans)) == len(spans)
    for i, low in enumerate(bounds):
        for high in bounds[i + 1:]:
            inside = [(a, b) for a, b in spans if low <= a and b <= high]
            assert high - low < 100 or (min(a for a, _ in inside), max(b for _, b in inside)) == (low, high)


def test_fingerprints_follow_edits(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)] + ["the"] * 200
    text = prose(rng, words, 600)
    a, b, c = map(spotsigs.signatures, (text, text[:-300] + " other end", prose(rng, words, 600)))
    assert spotsigs.likeness(a, a) == 1 and spotsigs.likeness(a, b) > 0.8 and spotsigs.likeness(a, c) < 0.05
    assert all(len(spotsigs.signatures(t or "")) for t in ODD)
    docs = docs_of(spark, [text, text[:-300] + " other end", text, prose(rng, words, 600), *ODD])
    pairs = spotsigs.similar_sets(spotsigs.fingerprints(docs)).where("b < 4").collect()
    assert [(r.a, r.b) for r in pairs] == [(0, 1)]


def test_language_and_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    words = {"en": "the of and house there which with".split(), "de": "der die und haus nicht für über".split()}
    rows = []
    for i in range(300):
        lang, junk = ("en", "de")[i % 2], i % 3 == 0
        text = " ".join(w.upper() + "!!" if junk else w for w in rng.choices(words[lang], k=30))
        rows.append((i, text, lang, int(not junk)))
    rows += [(1000 + i, t, None, None) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    found = rows_of(language.predict(docs, language.train(docs, ~held_out("doc_id"))))
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows[:300])
    assert [found[1000 + i].lang_pred == "und" for i in range(5)] == [True] * 5 and all(0 <= r.score <= 1 for r in found.values())
    measured = quality.document_statistics(docs)
    models = quality.train(measured.join(docs.where(~held_out("doc_id")).select("doc_id", "label"), "doc_id"))
    scored = rows_of(quality.score(measured, models))
    assert all(scored[i].predicted == label for i, _, _, label in rows[:300]) and len(scored) == len(rows)
    assert all(0 <= r.score <= 1 for r in scored.values())
    assert quality.score(measured, None).where("score = 0.5").count() == len(rows)
