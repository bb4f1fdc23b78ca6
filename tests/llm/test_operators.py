"""Each operator against a plain definition of its result, on small rows with odd ones among them."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash

from perpwatch.llm import (
    decontaminate, exact_dedup, pii, quality, repeats, simhash, token_counts, toxicity)
from perpwatch.llm.text import id_fold

WORDS = "the of and stone river cloud amber lantern quiet morning paper window orchard".split()
# Extra columns whose names clash with those that the operators make themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size int, digest string, "
          "position int, content string, score double, label int")
SCHEMA_COLUMNS = [column.split()[0] for column in SCHEMA.split(", ")]


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ly"]) for _ in range(words))


def rows_of(texts):
    return [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", 0, "x", 1, "x", 1, "x", 1.0, 1)
            for i, t in texts]


@pytest.fixture(scope="module")
def texts():
    base = prose(1)
    return [(1, base), (2, base.replace(" ", "  ")), (3, None), (4, ""), (5, " \t\n"), (6, "one"), (7, prose(2, 3000)),
            (8, prose(3)), (8, prose(3)), (9, base + " end"), (10, "\N{GRINNING FACE} " + prose(4)), (11, "no " * 90), (12, prose(5))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, none, texts):
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in texts]
    want = sorted((i, min(j for j, u in plain if u == t), sum(u == t for _, u in plain), hashlib.sha256(t.encode()).hexdigest())
                  for i, t in plain)
    got = exact_dedup.mark_copies(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    assert exact_dedup.mark_copies(none).count() == 0


def test_near_duplicates(spark, docs, none, texts):
    def plain(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    got = simhash.near_duplicates(docs).collect()
    prints = {i: plain(t) for i, t in texts}
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {r.doc_id: r.component_id for r in got} == group
    assert len(got) == len(texts) and simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("group_rows", [2, 40, 16_000])
def test_close_prints_meet_in_small_groups(spark, group_rows):
    draw = random.Random(5)
    seeds = [draw.getrandbits(64) for _ in range(40)]
    prints = sorted({s ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for s in seeds for _ in range(12)})
    table = spark.createDataFrame([(p - (p >> 63 << 64), i) for i, p in enumerate(prints)], "fingerprint long, id long")
    links = simhash.close_links(table, 3, group_rows)
    from perpwatch.llm.components import connected_components
    got = {r.node: r.component for r in connected_components(links).collect()}
    group = list(range(len(prints)))
    for _ in range(12):
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [got.get(i, i) for i in range(len(prints))] == group


def test_trees_find_all_pairs_of_a_group():
    """Groups above the size of a leaf: scattered prints, and a crowd in which all are close to many."""
    draw = np.random.default_rng(8)
    scattered = draw.integers(0, 1 << 63, 1500, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (1500, 2), dtype=np.uint64)
    near = scattered ^ flips[:, 0] ^ flips[:, 1]
    crowd = scattered[0] ^ flips[:, 0] ^ (np.uint64(1) << draw.integers(0, 64, 1500, dtype=np.uint64))
    for prints in (np.unique(np.append(scattered, near)), np.unique(crowd)):
        links = [set(zip(a.tolist(), b.tolist())) for a, b in simhash.group_links(prints, np.arange(len(prints)), 3)]
        group = list(range(len(prints)))

        def root(i):
            while group[i] != i:
                i = group[i]
            return i

        for a, b in set().union(*links):
            group[max(root(a), root(b))] = min(root(a), root(b))
        for i, p in enumerate(prints):
            for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 3):
                assert root(i) == root(int(j))


def test_personal_data(spark, none):
    # All data below are made up for the test.
    text = ("\N{GRINNING FACE} mail a.b@x.org+d@e.fr now, host 10.0.0.255 not 1.2.3.256; card 4111 1111 1111 1111, 4111-1111-1111-1112, "
            "+1 (212) 555-0100 or phone 212-555-0100, account GB82 WEST 1234 5698 7654 32. ")
    long = "1" * 300_000 + " " + "a." * 100_000 + "@" + " 1" * 100_000
    rows = rows_of([(1, text), (2, None), (3, ""), (4, long), (5, text)])
    found = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in found[1].spans] == [
        ("email", "a.b@x.org"), ("email", "+d@e.fr"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0100"), ("local_phone", "212-555-0100"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert [s.kind for s in found[1].base] == ["email", "email", "ip", "card", "phone"]
    assert not found[2].spans and not found[3].spans and found[4].base == [] and found[5].spans == found[1].spans
    assert pii.find_personal_data(none).count() == 0


def test_account_numbers_end_by_their_length(spark):
    # Account numbers made up for the test.
    accounts = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"]
    rows = rows_of((i, f"Pay to {a} {after}") for i, (a, after) in enumerate(
        (a, after) for a in accounts for after in ("Please confirm", "BIC COBADEFF", "2024 fees", "X", "")))
    for r in pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect():
        text = rows[r.doc_id][1]
        assert accounts[r.doc_id // 5] in [text[s.start:s.end] for s in r.spans if s.kind == "iban"], text


def test_context_word_holds_for_a_whole_list(spark):
    # Numbers made up for the test.
    texts = [("phone 212-555-0100 or 212-555-0199", 2), ("SSN: 123-45-6789, 234-56-7890, 345-67-8901 and 456-78-9012", 4),
             ("phone 212-555-0100. Order 212-555-0199", 1), ("parts 212-555-0100, 212-555-0199", 0)]
    found = pii.find_personal_data(spark.createDataFrame(rows_of((i, t) for i, (t, _) in enumerate(texts)), SCHEMA))
    assert {r.doc_id: len(r.spans) for r in found.collect()} == {i: n for i, (_, n) in enumerate(texts)}


def test_token_counts(docs, none, texts):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect())
    assert got == sorted((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in texts)
    assert token_counts.count_tokens(none, path).count() == 0
    with open(path, "rb") as file:
        counter = token_counts.TextCounter(token_counts.PieceCounter(token_counts.read_scores(file.read())))
    draw = random.Random(3)
    for _ in range(2000):
        text = "".join(draw.choice(["a", "the", "ing", " ", "  ", "\n", "\t", "\N{LOWER ONE EIGHTH BLOCK}", "\xe9", "日", "<s>", "\0", "!!", "0"])
                       for _ in range(draw.randrange(25)))
        assert counter.count(text, chunk=draw.choice([1, 2, 5, 1000])) == len(model.encode(text)), text


def test_leaks_survive_changed_words(spark, none):
    item = prose(40, 30)
    changed = item.split()
    changed[7] = changed[20] = "other"
    texts = [(1, f"{prose(41)} {item.upper()}! {prose(42)}"), (2, f"{prose(43)} {' '.join(changed)}"), (3, prose(44)), (4, None),
             (5, " ".join(item.split()[4:20])), (6, " ".join(sorted(item.split()))), (1, item)]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows_of(texts), SCHEMA), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 1), (5, 1)]
    assert decontaminate.find_leaks(none, benchmark).count() == 0
    assert decontaminate.find_leaks(spark.createDataFrame(rows_of(texts), SCHEMA), benchmark.limit(0)).count() == 0


def test_leaks_equal_a_comparison_at_every_place(spark):
    """Items of all lengths, copied into documents with changed words, against every alignment of every pair."""
    draw = random.Random(11)
    items = [[f"w{draw.randrange(60)}" for _ in range(n)] for n in (1, 3, 4, 5, 7, 8, 8, 9, 10, 11, 12, 13, 13, 20, 40)]
    texts = [" ".join(items[0]), " ".join(items[2]).upper(), " ".join(items[2]) + " more", None, "", "?!", "w1 " * 3000]
    for item in items * 12:
        copy = list(item)
        for at in draw.sample(range(len(copy)), min(len(copy), draw.randrange(4))):
            copy[at] = "changed"
        around = [f"w{draw.randrange(60)}" for _ in range(30)]
        cut = draw.choice([0, 0, 15])
        texts.append(", ".join(around[:cut] + copy + around[15:15 + draw.choice([0, 15])]))

    def leaks(words, item):
        n, wide = len(item), min(13, len(item))
        if n < 5:
            return words == item
        need = n if n < 8 else -(-wide * 8 // 10)
        for shift in range(-n, len(words)):
            same = [0 <= i + shift < len(words) and words[i + shift] == w for i, w in enumerate(item)]
            if any(sum(same[i:i + wide]) >= need for i in range(n - wide + 1)):
                return True
        return False

    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if leaks(re.findall(r"\w+", (t or "").lower()), item)}
    found = decontaminate.find_leaks(spark.createDataFrame(rows_of(enumerate(texts)), SCHEMA), spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 60


def test_repeated_strings(docs, none, spark):
    draw = random.Random(8)
    base = "".join(draw.choice("abcdef gh\xe9") for _ in range(4000))
    texts = [(i, base[a:a + draw.randrange(600)] + prose(i, 9) + "xy" * draw.randrange(90)) for i, a in enumerate(
        [draw.randrange(3500) for _ in range(25)])] + [(30, None), (31, ""), (32, base), (33, base), (34, "z" * 99), (35, "z" * 101)]
    seen, want = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        hit = [False] * len(data)
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                hit[s:s + 100] = [True] * 100
            seen.add(data[s:s + 100])
        want[i] = bytes(b for b, h in zip(data, hit) if not h)
    got = repeats.remove_repeats(spark.createDataFrame(rows_of(texts), SCHEMA).repartition(4)).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    assert repeats.remove_repeats(none).count() == 0


def test_region_hashes_are_spread_evenly():
    hashes = repeats.regions([prose(3, 20_000).encode()], 100)[3]
    assert 0.4 < (hashes >> np.uint64(63)).mean() < 0.6


def test_hashes_survive_packing():
    draw = np.random.default_rng(2)
    hashes = np.sort(np.append(draw.integers(0, 1 << 64, 1000, dtype=np.uint64), np.array([0, 0, 7, 7, (1 << 64) - 1], np.uint64)))
    assert (repeats.unpack(repeats.pack(hashes)) == hashes).all() and len(repeats.unpack(repeats.pack(hashes[:0]))) == 0
    assert repeats.at_most_twice(np.array([5, 3, 5, 5, 1, 5], np.uint64)).tolist() == [1, 3, 5, 5]


def test_classifiers_on_unseen_texts(spark, none):
    # Made-up labels: symbols after words make a text bad, and one invented insult makes it toxic.
    rows, labels = [], []
    for i in range(600):
        bad, toxic = i % 4 == 0, i % 5 == 0
        text = prose(i, 40)
        text = re.sub(" ", " $$$ ", text) if bad else text
        rows.append((i, f"{text} {'grumblefink' if toxic else 'kind'} {prose(i + 1, 10)}"))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(900, None), (901, ""), (902, "grumble-fink"), (903, "g r u m b l e f i n k"), (904, "grummblefink")]
    docs = spark.createDataFrame(rows_of(rows), SCHEMA)
    marks = spark.createDataFrame(labels + [(900, None, None)], "doc_id long, quality int, toxic int")
    learn = id_fold("doc_id", 4) != 2
    good = {r.doc_id: r.score for r in quality.score_quality(docs, marks, "quality", learn).collect()}
    toxic = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, marks, "toxic", learn).collect()}
    assert all((good[i] >= 0.3) == bool(q) and (toxic[i] >= 0.3) == bool(t) for i, q, t in labels)
    assert all(toxic[i] >= 0.3 for i in (902, 903, 904)) and toxic[900] == toxic[901] < 0.3
    for operator in (quality.score_quality, toxicity.score_toxicity):
        assert operator(none, marks.withColumnRenamed("quality", "q"), "toxic", learn).count() == 0
        assert {r.score for r in operator(docs, marks.limit(0), "toxic", learn).collect()} == {0.5}


def test_every_insult_is_learned(spark):
    # Made-up insults without a letter in common, each toxic text with four of them; the last 30 are rarer.
    # Harmless texts have odd words too, each its own.
    draw = random.Random(6)
    insults = ["".join(chr(0x4E00 + 9 * i + j) for j in range(9)) for i in range(160)]
    used = insults[:130] * 10 + insults[130:] * 7
    draw.shuffle(used)
    rows = [(i, f"{prose(i, 15)} {' '.join(f'{w} {draw.choice(WORDS)}' for w in used[i * 4:i * 4 + 4])} {prose(-i, 9)}") for i in range(len(used) // 4)]
    labels = [(i, 1) for i, _ in rows] + [(i, 0) for i in range(1000, 2200)]
    rows += [(i, f"{prose(i, 28)} {''.join(chr(0x5400 + 9 * (i - 1000) + j) for j in range(9))}") for i in range(1000, 2200)]
    rows += [(3000 + i, f"{prose(i, 20)} {insult} {prose(i + 50, 9)}") for i, insult in enumerate(insults[130:])]
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.score_toxicity(spark.createDataFrame(rows_of(rows), SCHEMA), marks, "toxic", id_fold("doc_id", 4) >= 0)
    assert scored.where("doc_id >= 3000 and score < 0.3").count() == 0
