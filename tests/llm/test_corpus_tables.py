"""Corpus operators on small made-up tables, held against brute force."""

import os
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from staffgap.llm import decontamination, neighbours, packing, sharding, simhash, tables, token_files
from staffgap.llm.text_encoding import TextEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, _id string, component_id string"


def make_docs(spark, rows):
    """Documents with columns whose names operators also use."""
    return spark.createDataFrame([(k, text, "en", f"s{(k or 0) % 3}", None, "x", "y", "z") for k, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, odd and very long ones."""
    rng = np.random.default_rng(1)
    words = ["w" + str(k) for k in range(400)]
    found = [" ".join(rng.choice(words, rng.integers(1, 300))) for _ in range(60)]
    found += [found[0], found[0], found[1] + " end", "Start " + found[2], None, "", "  ", "one", "Été ß!\tx", found[3] * 60]
    return [*enumerate(found), (None, "no id"), (5, found[5])]


def test_shards_balance_bytes_and_number_slots(spark, texts):
    docs = make_docs(spark, texts)
    rows = sharding.shard_documents(docs, shards=5).collect()
    assert len(rows) == len(texts)
    sizes = {}
    for row in rows:
        sizes.setdefault(row["shard"], []).append((row["slot"], row["size"]))
    for own in sizes.values():
        assert sorted(slot for slot, _ in own) == list(range(len(own)))
    largest = max(row["size"] for row in rows)
    totals = [sum(size for _, size in own) for own in sizes.values()]
    assert max(totals) - min(totals) <= 2 * largest
    assert {(r["doc_id"], r["text_crc32"], r["size"]) for r in rows} == {
        (k, zlib.crc32((t or "").encode()), len((t or "").encode()) + 8) for k, t in texts
    }


def test_written_shards_hold_all_texts(spark, texts, tmp_path):
    docs = make_docs(spark, [x for x in texts if x[0] is not None][:40])
    sharding.write_shards(docs, sharding.shard_documents(docs, target_bytes=20000), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r["text"] or "" for r in written.collect()) == sorted(r["text"] or "" for r in docs.collect())
    assert written.select("shard").distinct().count() > 1


def test_near_duplicates_equal_all_pairs(spark, texts):
    found = simhash.near_duplicate_groups(make_docs(spark, texts), words=4, bits=4).collect()
    prints = {(k, t): simhash.fingerprint(t, 4) for k, t in texts}
    group = {x: x for x in set(prints.values())}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in combinations(group, 2):
        if (a ^ b).bit_count() <= 4:
            group[root(a)] = root(b)
    lowest = {}
    for (k, _), value in prints.items():
        if k is not None:
            lowest[root(value)] = min(k, lowest.get(root(value), k))
    expected = sorted(((k, prints[k, t], lowest.get(root(prints[k, t]))) for k, t in texts), key=str)
    assert sorted(((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in found), key=str) == expected


def test_a_key_shared_by_many_fingerprints_is_sliced(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 8)
    # A chain in which each value differs from the next by two bits, and only links of the chain connect it.
    chain = [sum(3 << 2 * k for k in range(n)) for n in range(24)]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in chain], "fingerprint long"), 2, 5).collect()
    reached, more = {0}, True
    while more:
        more = {x for a, b in links for x in (a, b) if a in reached or b in reached} - reached
        reached |= more
    assert reached == set(chain)


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 10_001).astype("<u4")
    assert (token_files.unpack(token_files.pack(ids, bits), bits, ids.size) == ids).all()


def test_token_files_hold_the_tokenizers_ids(spark, texts):
    from pyarrow import fs
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    files = token_files.write_token_files(make_docs(spark, texts), path, end_id=2)
    rows = token_files.read_token_files(files, token_files.crc32, "crc").orderBy("start").collect()
    plain, at = Tokenizer.from_file(path), 0
    expected = {}
    for k, text in texts:
        expected.setdefault(k, []).append(np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4"))
    assert [r["doc_id"] for r in rows] == sorted((k for k, _ in texts), key=lambda k: -1 if k is None else k)
    for row in rows:
        assert row["start"] == at
        assert row["crc"] in {zlib.crc32(ids.tobytes()) for ids in expected[row["doc_id"]]}
        at += row["n_tokens"]
    store, name = fs.FileSystem.from_uri(files.orderBy("file_no").first()["path"])
    with store.open_input_file(name) as source:
        file = token_files.TokenFile(source)
        every = file.read(0, int(file.starts[-1]))
        assert (file.read(3, 9) == every[3:9]).all() and (file.document(1) == every[file.starts[1] : file.starts[2]]).all()


def test_packed_sequences_hold_every_id_once(spark, texts):
    from tokenizers import Tokenizer

    path, size = tokenizer_path("byte_bpe_50k.json"), 256
    rows = packing.pack_documents(make_docs(spark, texts), path, size=size, end_id=0).collect()
    plain = Tokenizer.from_file(path)
    wanted = sorted(tuple([*plain.encode(t or "", add_special_tokens=False).ids, 0]) for _, t in texts)
    documents, sequences = {}, {}
    for row in sorted(rows, key=lambda r: r["piece"]):
        assert row["length"] == len(row["ids"]) // 4 and (row["piece"] == 0 or row["length"] == size)
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        if row["doc_id"] != 5:
            documents.setdefault(row["doc_id"], []).extend(np.frombuffer(row["ids"], "<u4").tolist())
    assert all(tuple(ids) in wanted for ids in documents.values())
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= size
    assert len(sequences) <= -(-sum(map(len, wanted)) // size) + 2


def test_fullest_combination_is_the_best_one():
    rng = np.random.default_rng(3)
    for _ in range(40):
        lengths = rng.integers(1, 30, 7).tolist()
        sums = {sum(some) for n in range(8) for some in combinations(lengths, n)}
        chosen = packing.fullest({n: lengths.count(n) for n in lengths}, 40)
        assert sum(n * k for n, k in chosen.items()) == max(x for x in sums if x <= 40)
        assert all(k <= lengths.count(n) for n, k in chosen.items())


def test_nearest_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((300, 16)).astype(np.float32).tolist()
    points[7] = points[9] = points[0]
    odd = [(300, None), (301, []), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] * 16), (None, points[1]), (310, [1.0, 2.0])]
    table = spark.createDataFrame([*enumerate(points), *odd], "vec_id long, embedding array<float>")
    rows = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect()
    unit = np.array(points, float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    expected = []
    for q in range(0, 300, 10):
        scores = unit @ unit[q]
        expected += [(q, x) for x in sorted((k for k in range(300) if k != q), key=lambda k: (-round(scores[k], 12), k))[:5]]
    assert [(r["query_id"], r["vec_id"]) for r in rows] == expected


def test_benchmark_passages_are_found_and_clean_documents_left(spark, texts):
    words = re.findall(r"\S+", texts[1][1] + " " + texts[4][1])[:60]
    item = " ".join(words)
    rows = [(k, t) for k, t in texts if k not in (1, 4, 62)]
    rows += [(900, "Before. " + item.upper() + " after"), (901, "x " + " ".join([*words[:58], "other", "end"]) + " y"), (902, " ".join(words[:25]))]
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, ""), (None, "five words that no text has")], "item_id long, text string")
    found = decontamination.benchmark_matches(make_docs(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(900, 1, 1), (901, 1, 1)}
    assert {r["doc_id"]: round(r["similarity"], 3) for r in found} == {900: 1.0, 901: round(54 / 58, 3)}


def test_overlapping_items_of_one_length_are_both_found(spark):
    words = [f"w{k}" for k in range(1, 76)]
    benchmark = spark.createDataFrame([(1, " ".join(words[:50])), (2, " ".join(words[25:]))], "item_id long, text string")
    found = decontamination.benchmark_matches(make_docs(spark, [(7, " ".join(words[13:]))]), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"], r["similarity"]) for r in found] == [(7, 2, 12, 1.0)]


def plain_matches(docs, items):
    """The best similarity of each document and item over all windows."""
    found = {}
    for doc_id, text in docs:
        for item_id, item in items:
            n = len(item.split())
            width = min(n, 5)
            runs = lambda words: Counter(tuple(words[k : k + width]) for k in range(len(words) - width + 1))
            own, words, best = runs(item.split()), text.split(), 0
            for start in range(len(words)):
                window = runs(words[start : start + n])
                common = (own & window).total()
                best = max(best, common / (own.total() + window.total() - common))
            if best >= 0.8:
                found[doc_id, item_id] = round(best, 6)
    return found


@pytest.mark.parametrize("vocabulary", [3, 12])
def test_leaks_equal_all_windows(spark, vocabulary):
    rng = np.random.default_rng(vocabulary)
    words = lambda least, most: " ".join(map(str, rng.integers(0, vocabulary, rng.integers(least, most))))
    items = [(k, words(1, 5) if k < 3 else words(5, 50)) for k in range(25)]
    tail = " ".join(f"w{k}" for k in range(40))
    items += [(90, "0 " * 10 + tail), (91, items[5][1]), (92, f"{tail} 1 2"), (93, "0 0 0 0 0 0 0")]
    docs = [(k, words(1, 90)) for k in range(60)] + [(900, "0 " * 60 + tail), (901, "x " * 9 + tail + " 1")]
    for k, (_, item) in enumerate(items):
        own = item.split()
        changed, cut = own.copy(), len(own) // 2
        changed[cut : cut + 1] = ["z", "z"]
        docs += [(100 + k, f"{words(1, 20)} {item} {words(1, 20)}"), (200 + k, " ".join(["y", *changed, "y"])), (300 + k, " ".join(own[cut:] + own[:cut]))]
    made = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(make_docs(spark, docs), made).collect()
    assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 6) for r in found} == plain_matches(docs, items)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name):
    from tokenizers import Tokenizer

    with open(tokenizer_path(name), encoding="utf-8") as source:
        definition = source.read()
    encoder, plain = TextEncoder(definition), Tokenizer.from_str(definition)
    letters = [chr(x) for x in range(0x250) if chr(x).isalpha()]
    signs = [chr(x) for x in range(32, 127)]
    texts = [f"a{letter}{sign}b" for letter in letters for sign in signs]
    rng = np.random.default_rng(6)
    alphabet = [*letters, *signs * 4, *" \n" * 60, "漢", "́", "\t"]
    texts += ["".join(rng.choice(alphabet, rng.integers(1, 30))) for _ in range(5000)]
    want = [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == want


def plain_word_pair_model(texts):
    """Probability of a word after another, straight from the definition; a word never seen is None."""
    rings = [["", *text.split()] for text in texts]
    pairs = Counter(pair for ring in rings for pair in zip(ring[-1:] + ring, ring))
    words = Counter(word for _, word in pairs)

    def discounts(counts):
        n = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
        cut = [0.5, 0.75, 0.9]
        if all(n[:3]):
            y = n[0] / (n[0] + 2 * n[1])
            cut = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]
        return {key: cut[min(c, 3) - 1] for key, c in counts.items()}

    off_words, off_pairs = discounts(words), discounts(pairs)
    total = sum(words.values())

    def of_word(word):
        own = (words[word] - off_words[word]) / total if word in words else 0.0
        return own + sum(off_words.values()) / total / (len(words) + 1)

    def probability(before, word):
        uses = sum(n for (a, _), n in pairs.items() if a == before)
        if not uses:
            return of_word(word)
        rest = sum(off for (a, _), off in off_pairs.items() if a == before) / uses
        own = (pairs[before, word] - off_pairs[before, word]) / uses if (before, word) in pairs else 0.0
        return own + rest * of_word(word)

    return probability, [*words, None]


def test_written_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    used = lambda: sum(disk.getAllFiles().apply(k).length() for k in range(disk.getAllFiles().size()))
    before = used()
    table = tables.stage(spark.range(300_000).groupBy(F.xxhash64("id").alias("key")).count(), "test-table")
    for _ in range(50):
        if used() < before + 500_000:
            break
        time.sleep(0.2)
    assert used() < before + 500_000 and table.count() == 300_000


def test_only_own_tables_are_discarded(spark, tmp_path):
    own, other = tables.stage(spark.range(5), "test-table"), str(tmp_path / "other")
    spark.range(3).write.parquet(other)
    folder = own.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
    assert os.path.isdir(folder)
    tables.discard(own.union(spark.read.parquet(other)))
    assert not os.path.exists(folder) and spark.read.parquet(other).count() == 3
