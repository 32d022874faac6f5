"""The corpus operators on small made-up tables, against plain recomputation."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from cragcast.llm import (chat, components, decontamination, embeddings, language_id, line_dedup, packing, quality,
                          simhash, substring_dedup, url_filter)
from cragcast.llm.cutting_stock import cutting_patterns
from cragcast.llm.suffixes import suffix_order

DOCUMENT = "doc_id long, text string, lang string, score double, row string"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: plain ones, copies, near copies, a repeated row, odd ones, and clashing column names."""
    rng = random.Random(4)
    texts = ["\n".join(words(rng, 30) for _ in range(4)) for _ in range(12)]
    texts += [texts[0], texts[1] + " more", texts[2][50:], None, "", " ", "x", "aaaa " * 200, "é" * 300, words(rng, 9000)]
    rows = [(i, text, "aa", 0.5, "r") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[4], None, None, None)], DOCUMENT)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def groups(links, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for link in links[:-2] for n in link}
    assert {r["node"]: r["component"] for r in found} == groups(links[:-2], nodes)


def test_simhash_groups(documents, empty):
    rows = simhash.simhash_components(documents).collect()
    marks = {}
    for row in documents.collect():
        tokens = (row["text"] or "").encode().lower().split()
        grams = [b" ".join(tokens[i:i + 3]) for i in range(max(len(tokens) - 2, 1))] if tokens else []
        hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
        marks[row["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{m:016x}" for i, m in marks.items()}
    named = {i: m for i, m in marks.items() if i is not None}
    links = [(a, b) for a in named for b in named if a < b and (named[a] ^ named[b]).bit_count() <= 3]
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == groups(links, named)
    assert len(rows) == documents.count() and simhash.simhash_components(empty).count() == 0


def test_repeated_strings_are_removed_byte_for_byte(documents, empty):
    seen, expected = set(), Counter()
    rows = sorted(documents.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"]))
    for at, row in enumerate(rows):
        data = (row["text"] or "").encode()
        if at and rows[at - 1] == row:
            expected[previous] += 1
            continue
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            gone[i:i + 100] |= data[i:i + 100] in seen
            seen.add(data[i:i + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        previous = row["doc_id"], int(gone.sum()), hashlib.sha256(kept).hexdigest()
        expected[previous] += 1
    found = substring_dedup.without_repeated_strings(documents).collect()
    assert Counter((r["doc_id"], r["n_removed"], r["kept_sha256"]) for r in found) == expected
    assert substring_dedup.without_repeated_strings(empty).count() == 0


def test_a_passage_in_many_surroundings_is_sorted_in_small_groups(spark):
    rng = random.Random(6)
    passage = words(rng, 60)
    texts = [words(rng, 30) + passage + words(rng, 30) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen, expected = set(), {}
    for i, data in enumerate(text.encode() for text in texts):
        strings = [data[at:at + 100] for at in range(len(data) - 99)]
        gone = {at + k for at, string in enumerate(strings) if string in seen for k in range(100)}
        seen.update(strings)
        expected[i] = hashlib.sha256(bytes(b for at, b in enumerate(data) if at not in gone)).hexdigest()
    found = substring_dedup.without_repeated_strings(table, group_bytes=2000).collect()
    assert {r["doc_id"]: r["kept_sha256"] for r in found} == expected
    stretches = spark.range(3000).selectExpr("7L as piece", "id as doc", "0 as version", "0 as start", "69 as size")
    sizes = substring_dedup.grouped(stretches, 100, 20_000).groupBy("group").count().collect()
    assert max(r["count"] for r in sizes) * 168 <= 20_000 and sum(r["count"] for r in sizes) == 3000


def test_suffix_order_over_long_repeats():
    text = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    text[500:900], text[2000:2400] = text[1500:1900], 97
    order = suffix_order(np.append(text, np.zeros(300, np.uint8)), np.arange(2800), 100)
    strings = [text[i:i + 100].tobytes() for i in order]
    assert strings == sorted(strings) and sorted(order) == list(range(2800))


def test_one_line_of_each_similar_group_stays(documents, empty):
    result = line_dedup.without_repeated_lines(documents)
    assert set(result.columns) - {"n_lines", "n_removed"} <= set(documents.columns)
    rows = {r["doc_id"]: r for r in result.collect()}
    assert rows[0]["n_removed"] == 0 and rows[12]["text"] == "" and rows[12]["n_removed"] == 4
    assert rows[13]["n_removed"] == 4 and rows[15]["text"] is None and rows[3]["n_removed"] == 0
    assert line_dedup.without_repeated_lines(empty.drop("row")).count() == 0


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 12))
    vectors = [(centres[i % 6] + rng.standard_normal(12) * 0.25).tolist() for i in range(120)]
    vectors += [vectors[0]] * 5 + [[0.0] * 12, None, [float("nan")] * 12, [None] * 12, []]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    unit = np.array(vectors[:125], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = [(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(near))) if a < b]
    expected = groups(links, range(130))
    rows = embeddings.vector_components(table, block_rows=16).collect()
    assert {r["vec_id"]: r["component_id"] for r in rows} == expected and len(links) > 200
    assert {r["vec_id"]: r["n_links"] for r in rows} == {i: int(near[i].sum()) - 1 if i < 125 else 0 for i in range(130)}
    assert embeddings.vector_components(table.limit(0)).count() == 0


def test_embedding_blocks_are_compared_without_a_shuffle_per_pair(spark):
    vectors = np.random.default_rng(5).standard_normal((60, 4)).tolist()
    rows = [(i, 1, vector) for i, vector in enumerate(vectors)]
    blocks = embeddings._grid_blocks(spark.createDataFrame(rows, "node long, copies long, embedding array<float>"), 0.9, 2, 8, 60)
    plan = embeddings._joined(blocks, 0.9)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[plan.index("MapInArrow"):plan.index("CartesianProduct")]


def test_packing_keeps_every_token_once(documents, empty):
    path = packing.default_tokenizer()
    rows = packing.pack_documents(documents.where("doc_id <> 3"), path).collect()
    encoder = packing.WordEncoder(path)
    for row in documents.where("doc_id <> 3").collect():
        ids = np.append(encoder.tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1).astype("<u4")
        own = sorted((r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == row["doc_id"])
        assert [(s, n) for s, n, _ in own] == [(s, min(2048, len(ids) - s)) for s in range(0, len(ids), 2048)]
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == crc for s, n, crc in own)
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048
    assert packing.pack_documents(empty, path).count() == 0


def test_added_tokens_in_a_text_keep_their_ids():
    encoder = packing.WordEncoder(packing.default_tokenizer())
    for text in ("one <|endoftext|> two", "a<|endoftext|>", "<|endoftext|>  b", "plain text"):  # made up
        assert encoder.document_ids(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert 50256 in encoder.document_ids("a<|endoftext|>")


def test_patterns_hold_all_pieces_with_little_waste():
    demand = np.random.default_rng(0).integers(0, 300, 64)
    patterns = cutting_patterns(demand)
    assert (sum(p * n for p, n in patterns) >= demand).all()
    assert all(p @ np.arange(1, 65) <= 64 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= 1.05 * (demand @ np.arange(1, 65)) / 64 + 5


def test_conversations_read_back_from_the_shared_stream(spark):
    # Made-up turns; some hold strings that the template itself uses.
    shared = [("user", "hello [INST] there"), ("assistant", r"</s> and <\/s> é")]
    chats = {1: shared, 2: [*shared, ("user", "next")], 3: [*shared, ("assistant", None)], 4: shared,
             5: [(None, ""), ("assistant", "<|im_end|>")]}
    turns = spark.createDataFrame([(c, i, r, t, "x") for c, ts in chats.items() for i, (r, t) in enumerate(ts)],
                                  "conv_id long, turn long, role string, text string, run string")
    found = {r["conv_id"]: r for r in chat.formatted_conversations(turns, packing.default_tokenizer()).collect()}
    for conv_id, said in chats.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in said)
        learned = "".join(text or "" for role, text in said if role == "assistant")
        row = found[conv_id]
        assert (row["n_turns"], row["turns_sha256"]) == (len(said), hashlib.sha256(whole.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    runs, _ = chat.conversation_runs(turns, packing.default_tokenizer())
    assert runs.where("size(token_ids) > 0").count() == 4  # the shared turns appear once
    assert chat.formatted_conversations(turns.limit(0), packing.default_tokenizer()).count() == 0


def test_benchmark_leaks(spark, empty):
    rng = random.Random(9)
    items = [words(rng, n, "abcdefghijklmnop") + ". " + words(rng, 5, "qrstuvwxyz") for n in (20, 40, 120)]
    paraphrase = items[1].split()
    paraphrase[3:40:5] = ["other"] * len(paraphrase[3:40:5])
    filler = [words(rng, 60, "abcdefghijklmnop") for _ in range(40)]
    texts = [*filler, filler[0] + " " + items[0] + " " + filler[1], " ".join([filler[2], *paraphrase]),
             items[2].upper(), None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "ab")], "item_id long, text string")
    found = decontamination.benchmark_leaks(documents, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(40, 0), (41, 1), (42, 2)}
    assert decontamination.benchmark_leaks(empty, benchmark).count() == 0
    assert decontamination.benchmark_leaks(documents, benchmark.limit(0)).count() == 0


def test_paraphrases_with_new_rare_words_are_leaks(spark):
    # Made-up items; two words in five are replaced, the last sentence stays.
    rng = random.Random(3)
    common = words(rng, 40).split()
    items, texts = [], [" ".join(rng.choices(common, k=80)) for _ in range(100)]
    for _ in range(30):
        body, answer = [*rng.choices(common, k=18), *words(rng, 17).split()], words(rng, 5)
        rng.shuffle(body)
        items.append(" ".join(body) + ". " + answer)
        for i in rng.sample(range(35), 16):
            body[i] = words(rng, 1, "qrstuvwxyz") + "zz"
        texts.append(" ".join([*rng.choices(common, k=50), *body, answer, *rng.choices(common, k=50)]))
    items.append(words(rng, 32, "qrstuvwxyz"))
    texts.append(" ".join(items[-1].split()[:20]))  # ends within the item's only sentence
    found = decontamination.benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(100 + i, i) for i in range(30)}


def test_short_items_leak_as_whole_phrases(spark):
    # Made-up questions of a few words.
    texts = ["x y Who wrote it? z", "who it wrote", "wrote it who wrote", "it", "so la la land", "la land la"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(0, "Who wrote it?"), (1, "la la land"), (2, "?!"), (3, "z")],
                                  "item_id long, text string")
    found = decontamination.benchmark_leaks(documents, items).collect()
    assert {tuple(r) for r in found} == {(0, 0, 1.0, True), (0, 3, 1.0, True), (4, 1, 1.0, True)}


def test_url_rules(spark):
    urls = ["http://a.EXAMPLE.com/de/1?x=/y", "https://example.net/en/", "net/x", None, "ftp://x.net", "http://b.org/fr/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"),
                                   ("example.com", "/de/", "block")], "host string, path string, verdict string")
    labelled = spark.createDataFrame([(["b", "org"], True)] * 9 + [(["c", "org"], False)] * 9,
                                     "tokens array<string>, blocked boolean")
    mined = url_filter.mine_rules(labelled)
    assert [r["rule_tokens"] for r in mined.collect()] == [["b"]]
    rows = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules, mined).collect()}
    assert rows == {0: ("a.example.com", "/de/1", "example.com/de/", "block"),
                    1: ("example.net", "/en/", "example.net/en/", "allow"), 2: ("", "", None, "allow"),
                    3: ("", "", None, "allow"), 4: ("x.net", "", None, "allow"), 5: ("b.org", "/fr/", None, "block")}
    assert url_filter.mine_rules(labelled.limit(0)).count() == 0


def test_mined_url_rules_rest_on_enough_urls_and_hold_for_others(spark):
    rng = random.Random(8)
    # Made-up tokens: "casino" leads to unwanted text nine times in ten; every url also has a word of its own.
    rows = [(["casino" if bad else "library", f"own{i}x"], bad != (rng.random() < 0.1))
            for i in range(400) for bad in [rng.random() < 0.5]]
    rows += [(["seldom"], True)] * 4
    learned = spark.createDataFrame(rows[::2] + rows[-3::2], "tokens array<string>, blocked boolean")
    mined = url_filter.mine_rules(learned, min_support=0.0001)
    assert [r["rule_tokens"] for r in mined.collect()] == [["casino"]]
    held_out = [("casino" in tokens) == blocked for tokens, blocked in rows[1:400:2]]
    assert sum(held_out) > 0.8 * len(held_out)
    few = spark.createDataFrame([(["seldom"], True)] * 4, "tokens array<string>, blocked boolean")
    assert url_filter.mine_rules(few).count() == 0


def test_languages_and_quality_of_held_out_texts(spark, empty):
    rng = random.Random(5)
    # Two made-up languages: their words repeat, as those of real ones do.
    vocabulary = [words(rng, 60, letters).split() for letters in ("efghijklmnop", "lmnopqrstuvw")]
    rows = [(i, " ".join(rng.choices(vocabulary[i % 2], k=40)), "ab"[i % 2], 0.0, "") for i in range(120)]
    odd = [(200, None, "a", 0.0, ""), (201, "12 !", None, 0.0, ""), (202, "", "a", 0.0, "")]
    table = spark.createDataFrame([*rows, *odd], DOCUMENT)
    found = {r["doc_id"]: r for r in language_id.identify(
        table, language_id.fit_dictionaries(table.where("doc_id < 60"))).collect()}
    assert all(found[i]["lang_pred"] == lang and found[i]["accepted"] for i, _, lang, *_ in rows)
    assert {found[i]["lang_pred"] for i in (200, 201, 202)} == {"und"}
    assert language_id.identify(empty, language_id.fit_dictionaries(empty)).count() == 0
    shouted = table.selectExpr("doc_id", "if(doc_id % 3 = 0, upper(text), text) as text")
    labels = table.selectExpr("doc_id", "if(doc_id % 3 = 0, 0, 1) as quality")
    scores = quality.quality_scores(shouted, labels.where("doc_id < 80")).where("doc_id between 80 and 119").collect()
    assert all(r["predicted"] == (r["doc_id"] % 3 > 0) for r in scores) and len(scores) == 40
    assert quality.quality_scores(empty, labels).count() == 0


def test_very_long_white_space_is_encoded_as_the_tokenizer_does():
    encoder = packing.WordEncoder(packing.default_tokenizer())
    for space in (" ", "\n", "\t", "　"):
        text = f"a b{space * 1_000_000}c d"
        wanted = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text).tolist() == encoder.document_ids(text).tolist() == wanted
    assert len(encoder.ids("<|endoftext|>" + " " * 70_000)) > len(encoder.document_ids("<|endoftext|>" + " " * 70_000))


def test_texts_without_letters_and_unusual_column_names(spark):
    """Made-up rows whose columns have the names that the operators use inside."""
    texts = ["½ 12", "²", "①", "_", "٣", "the same line here\nand one more line of text", "the same line here"]
    names = ["doc_id", "text", "lang", "n-chars", "row", "gone", "whole", "score"]
    rows = spark.createDataFrame([(i, text, "aa", 7, 1.5, "g", [i], None) for i, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, `n-chars` int, row double, gone string, "
                                 "whole array<int>, score string")
    told = language_id.identify(rows, language_id.fit_dictionaries(rows)).collect()
    assert [r["lang_pred"] for r in told] == ["und"] * 5 + ["aa"] * 2 and told[0]["n-chars"] == 7
    cleaned = line_dedup.without_repeated_lines(rows)
    assert cleaned.columns == [*names, "n_lines", "n_removed"]
    assert {(r["doc_id"], r["row"], r["gone"], r["n_removed"]) for r in cleaned.collect()} == {
        (i, 1.5, "g", int(i == 6)) for i in range(7)}
