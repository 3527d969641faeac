"""The corpus operators against brute-force versions, on small made-up rows."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pitwall.llm import (
    chat,
    exact_dedup,
    licenses,
    mixing,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
    repeats,
    token_counts,
)
from pitwall.llm.labelled import held_out
from pitwall.llm.store import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, digest string, row int, length string"


def prose(seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioustrnlé") for _ in range(r.randint(2, 8))) for _ in range(words))


def corpus():
    """Made-up texts: nulls, empty and very long ones, copies, near copies, ties and repeated rows."""
    base, long = prose(1, 300), prose(2, 9000)
    edited = base.split(" ")
    edited[150] = "changed"
    texts = [None, "", " \n\t", "one two", base, base, base.replace(" ", "\n", 3), " ".join(edited), long, "a" * 700]
    texts += ["SHOUT!! IT!! " * 40, prose(3, 60) + "\nReleased under the MIT License.\n" + prose(4, 60)]
    texts += [prose(5, 80) + base[200:520] + prose(6, 80), "café <|endoftext|> it's 12 日本 " * 9]
    texts += [prose(10 + k, 40 + 7 * k) for k in range(40)]
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}") for k, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, base, "s1")]
    # The other columns clash with names that the operators use.
    return [(*row, "x", 1, "y") for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def index(spark):
    return exact_dedup.DigestIndex(spark, new_folder(spark, "test-index"), buckets=4)


def normal(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()


def first_null(value):
    return (value is not None, value or 0)


def test_exact_dedup_keeps_the_longest_of_equal_texts(spark, docs, empty):
    got = exact_dedup.deduplicate(docs, index(spark), "first").collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus():
        groups[normal(text)].append((-len(text or ""), first_null(doc_id), doc_id))
    for row in got:
        group = groups[row.text_sha256]
        assert (row.keep_id, row.group_size) == (min(group)[2], len(group))
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(dict.fromkeys(groups, 1))
    assert exact_dedup.deduplicate(empty, index(spark), "first").count() == 0


def test_digest_index_knows_earlier_batches_and_repeated_loads(spark):
    schema = "doc_id bigint, text string"
    known = index(spark)
    first = spark.createDataFrame([(1, "a b"), (2, "c")], schema)
    second = spark.createDataFrame([(3, "ab"), (4, "d")], schema)

    def load(docs, batch):
        return sorted((r.doc_id, r.keep_id, r.kept) for r in exact_dedup.deduplicate(docs, known, batch).collect())

    assert load(first, "one") == [(1, 1, True), (2, 2, True)]
    assert load(second, "two") == [(3, 1, False), (4, 4, True)] == load(second, "two")
    assert known.rows().count() == 3


def test_digest_index_is_read_right_without_its_catalog_entry(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    folder = new_folder(spark, "test-index")
    known = exact_dedup.DigestIndex(spark, folder, buckets=4)
    assert exact_dedup.deduplicate(docs, known, "one").where("kept").count() == 300
    spark.sql(f"DROP TABLE {known.table}")  # keeps the files
    again = exact_dedup.DigestIndex(spark, folder)
    assert exact_dedup.deduplicate(docs, again, "two").where("kept").count() == 0


def test_packing_places_every_token_once(docs, empty, tokenizer):
    got = packing.pack(docs, tokenizer, capacity=256, end_id=1).collect()
    encode = Tokenizer.from_file(tokenizer).encode
    want = Counter()
    for doc_id, text, *_ in corpus():
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[at : at + 256], "<u4")
            want[doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256
    assert len(sequences) <= 1.1 * sum(r.length for r in got) / 256 + 1
    assert packing.pack(empty, tokenizer).count() == 0


def test_plan_places_each_rank_of_each_length_once():
    r = random.Random(3)
    for _ in range(200):
        counts = {r.randint(1, 50): r.randint(1, 40) for _ in range(r.randint(1, 12))}
        used, seen = Counter(), Counter()
        for s in packing.plan(counts, 50):
            for rank in range(s.first_rank, s.last_rank + 1):
                used[s.first_bin + (rank - s.first_rank) // s.per_bin] += s.slot_length
                seen[s.slot_length, rank] += 1
        assert max(used.values()) <= 50
        assert seen == Counter({(n, k): 1 for n, c in counts.items() for k in range(c)})


def test_frequent_lengths_are_ranked_in_shares(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", 10)
    pieces = spark.range(95).selectExpr("id", "0 as piece", "7L as length")
    ranks = [r["rank"] for r in packing.rank_within_length(pieces, {7: 95}).collect()]
    assert sorted(ranks) == list(range(95))


def test_mix_comes_near_its_targets(spark, empty):
    rows = [(k, prose(k, k % 90), None if k % 11 == 0 else f"s{k % 4 * k % 5}") for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc_id: r for r in mixing.mix(docs).collect()}
    sizes, taken, targets = Counter(), Counter(), {}
    for k, text, source in rows:
        assert got[k]["size"] == len(WORD.findall(text)) and got[k].taken <= 3 * got[k]["size"]
        sizes[source] += got[k]["size"]
        taken[source] += got[k].taken
        targets[source] = got[k].target
    total, want = sum(sizes.values()), {}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    while len(want) < len(order):  # fill the sources that reach three times their size, then share again
        rest = [s for s in order if s not in want]
        level = (total - sum(want.values())) / sum(weights[s] for s in rest)
        full = {s: 3.0 * sizes[s] for s in rest if level * weights[s] > 3 * sizes[s]}
        want |= full or {s: level * weights[s] for s in rest}
    for s in order:
        assert targets[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 0.02 * sizes[s] + 1
    assert sorted(map(tuple, mixing.mix(docs.repartition(5)).collect())) == sorted(map(tuple, got.values()))
    assert mixing.mix(empty).count() == 0


def test_mix_takes_odd_rows(docs):
    assert mixing.mix(docs).count() == len(corpus())


def test_license_notices_survive_case_and_small_changes(spark, docs, empty):
    assert [(r.doc_id, r.license) for r in licenses.find_notices(docs).collect()] == [(11, "MIT")]
    text = prose(1, 90) + "\nthis WORK is licensed under the GNU general public license version 3\n" + prose(2, 90)
    cut = prose(3, 50) + " This Source Code Form is subject to the terms of the Mozilla Public License, v. 3 " + prose(4, 9)
    found = licenses.find_notices(spark.createDataFrame([(1, text), (2, cut)], "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "GPL-3.0"), (2, "MPL-2.0")]
    assert text.encode()[found[0].first_byte :].lower().startswith(b"this work") or found[0].doc_id == 2
    assert licenses.find_notices(empty).count() == 0


def test_short_notices_and_license_bodies_are_found(spark):
    rows = [(0, prose(1, 30) + "\nAll rights reserved.\n" + prose(2, 30)), (1, "all RIGHTS reserved"), (2, "All rights are reserved")]
    want = [(0, "All-Rights-Reserved"), (1, "All-Rights-Reserved")]
    for license, notices in licenses.NOTICES.items():
        for notice in notices:
            want.append((len(rows), license))
            rows.append((len(rows), f"{prose(3, 40)}\n# {notice.replace(' ', chr(10) + '# ', 2)}, {prose(4, 40)}"))
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == want
    assert {r.first_byte for r in found if r.doc_id == 0} == {len(prose(1, 30).encode()) + 1}


def test_most_of_a_notice_is_found_in_a_text_that_holds_nothing_else(spark):
    part = "This Source Code Form is subject to the terms of the Mozilla Public License, v"
    for rows in ([(1, part)], [(1, part), (2, prose(1, 90))]):
        found = licenses.find_notices(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)).collect()
        assert [(r.doc_id, r.license, r.first_byte) for r in found] == [(1, "MPL-2.0", 0)]


def without_repeats(texts):
    data = [(t or "").encode() for t in texts]
    strings = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = np.zeros(len(d) + 1, np.int8)
        for i in range(len(d) - 199):
            if strings[d[i : i + 200]] > 1:
                gone[i : i + 200] = 1
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("most", [20_000, 1])
def test_repeats_are_removed_to_the_byte(docs, empty, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_PASSAGES", most)
    rows = corpus()
    want = Counter((r[0], *x) for r, x in zip(rows, without_repeats([r[1] for r in rows])))
    got = repeats.remove_repeats(docs).drop("kept").collect()
    assert Counter(map(tuple, got)) == want
    assert repeats.remove_repeats(empty).count() == 0


def test_common_prefix_intervals_match_all_pairs():
    r = random.Random(5)
    for _ in range(300):
        suffixes = sorted("".join(r.choice("ab") for _ in range(r.randint(1, 8))) for _ in range(r.randint(2, 9)))
        before = [r.randint(0, 2) for _ in suffixes]
        share = lambda a, b: len(os.path.commonprefix([a, b]))
        got = repeats.longest_repeats([share(a, b) for a, b in zip(suffixes, suffixes[1:])], before)
        for k, s in enumerate(suffixes):
            lengths = []
            for n in range(1, len(s) + 1):
                group = [i for i, t in enumerate(suffixes) if t[:n] == s[:n]]
                ends = {suffixes[i][n : n + 1] for i in group}
                if len({before[i] for i in group}) > 1 and (len(ends) > 1 or ends == {""}):
                    lengths.append(n)
            assert got[k] == max(lengths, default=0)


def near_classes(texts):
    sets = []
    for text in texts:
        words = WORD.findall(text or "")
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {()})
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label


def test_near_groups_match_all_pairs(spark, docs, empty):
    rows = corpus()
    base = prose(77, 250).split(" ")
    for k in range(12):  # a chain in which each text changes another place of the one before
        base[20 * k + 3] = f"new{k}"
        rows.append((1000 + k, " ".join(base), "s", "", 1, ""))
    labels, members = near_classes([r[1] for r in rows]), defaultdict(list)
    for r, label in zip(rows, labels):
        members[label].append(r[0])
    got, kept = defaultdict(list), Counter()
    for r in near_dedup.near_groups(spark.createDataFrame(rows, SCHEMA)).collect():
        got[r.group_id].append(r.doc_id)
        kept[r.group_id] += r.kept
    order = lambda groups: sorted(sorted(g, key=first_null) for g in groups if None not in g)
    assert order(got.values()) == order(members.values()) and len(got) == len(members)
    assert set(kept.values()) == {1}
    assert near_dedup.near_groups(empty).count() == 0


def test_near_copies_among_filled_in_forms_are_found(spark):
    form, rows = prose(5, 204).split(" "), []
    for k in range(2000):  # two forms each have one of five fields in common: similarity 0.82, and 0.78 to all others
        for field in range(5):
            form[20 + 40 * field] = f"pair{k // 2}" if field == 0 else f"value{k}x{field}"
        rows.append((k, " ".join(form)))
    groups = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: (r.group_id, r.group_size) for r in groups} == {k: (k - k % 2, 2) for k in range(2000)}


def test_texts_that_repeat_their_differences_share_a_band():
    texts = []
    for k in range(0, 300, 3):  # similarity 0.82
        same = prose(k, 404)
        texts += [same + (" " + prose(k + other, 40)) * 8 for other in (1, 2)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(200)), pa.array(texts)], ["id", "text"])
    keys = [set(x) for part in near_dedup._sketch(iter([batch])) for x in part.column("keys").to_pylist()]
    assert all(a & b for a, b in zip(keys[::2], keys[1::2]))


def test_sketches_estimate_weighted_similarity():
    r = np.random.default_rng(1)
    runs = r.integers(0, 1 << 48, 1200, dtype=np.uint64)
    text = np.repeat([0, 1], [1000, 1000])
    both = np.concatenate((runs[:1000], runs[200:]))
    registers = [near_dedup.sketches(text, mixed, np.ones(2000), 2) for mixed in (both + np.uint64(k) for k in range(40))]
    assert np.mean([(a == b).mean() for a, b in registers]) == pytest.approx(800 / 1200, abs=0.03)


def labelled(spark):
    """Made-up good prose and shouted junk from one vocabulary, told apart by labels."""
    r, words = random.Random(9), prose(9, 500).split(" ")
    texts = [" ".join(r.choices(words, range(500, 0, -1), k=120)) for _ in range(400)]
    texts = [t if k % 4 else t.upper().replace(" ", "!! ") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return docs, spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(400)], "doc_id bigint, quality int")


def test_classifier_tells_held_out_documents_apart(spark, docs, empty):
    train, labels = labelled(spark)
    got = quality_model.classify(train, labels).collect()
    test = [r for r in got if r.held_out]
    assert {r.doc_id for r in test} == {k for k in range(400) if zlib.crc32(str(k).encode()) % 5 == 0}
    assert np.mean([r.predicted == (r.doc_id % 4 > 0) for r in test]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality_model.classify(docs, labels).collect())
    assert quality_model.classify(empty, labels).count() == 0


def test_training_holds_the_features_at_most_three_times(spark):
    texts = spark.createDataFrame([(i, prose(i, 60)) for i in range(600)], "doc_id bigint, text string")
    labels = texts.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    tracemalloc.start()
    quality_rules.train(texts, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    used = texts.where(~held_out("doc_id")).count()
    assert peak < 2.5 * used * 4096 * 4


def test_quality_rules_figures_and_verdicts(spark, docs, empty):
    train, labels = labelled(spark)
    model = quality_rules.train(train, labels)
    verdicts = quality_rules.judge(train, model).collect()
    assert np.mean([r.kept == (r.doc_id % 4 > 0) for r in verdicts]) > 0.97

    def figures(text):
        words = WORD.findall(text)
        runs = list(zip(words, words[1:], words[2:]))
        times = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    odd = corpus() + [(99, "a b c\n\na b c\n #x | <y>\n a b c\né é é é", "s", "", 1, "")]
    got = quality_rules.judge(spark.createDataFrame(odd, SCHEMA), model)
    assert Counter(map(tuple, got.select("doc_id", *names).collect())) == Counter(
        (r[0], *figures(r[1] or "")) for r in odd
    )
    assert got.where("kept and n_words < 50").isEmpty()
    kept = Counter(r.doc_id for r in quality_rules.keep_good(docs, model).collect())
    assert kept == Counter(r.doc_id for r in quality_rules.judge(docs, model).where("kept").collect())
    assert quality_rules.judge(empty, model).count() == 0


def test_field_tokens_add_up_to_the_whole_record(docs, empty, tokenizer):
    got = defaultdict(Counter)
    for r in token_counts.count_tokens(docs, tokenizer, ["source", "text"], ":").collect():
        got[r.doc_id][r.field] += r.n_tokens
    want = defaultdict(Counter)
    for doc_id, text, source, *_ in corpus():
        joined, end = f"{source or ''}:{text or ''}", len(source or "") + 1
        for first, _ in Tokenizer.from_file(tokenizer).encode(joined, add_special_tokens=False).offsets:
            want[doc_id]["source" if first < end else "text"] += 1
    assert {k: +v for k, v in got.items()} == want
    assert token_counts.count_tokens(empty, tokenizer, ["text"]).count() == 0


def test_chats_read_back_as_they_were(spark):
    r = random.Random(8)
    # Made-up turns full of control strings, with nulls, ties, repeated rows and neighbours of one role.
    parts = [*chat.CONTROLS, "<", "\\", "[", "\n", "hi", "<\\s>", "</s", "é"]
    rows = [
        (c, t // 2 if t % 3 else None, r.choice(["user", "assistant", None]), "".join(r.choices(parts, k=r.randint(0, 6))) or None)
        for c in [*range(20), None]
        for t in range(r.randint(1, 9))
    ]
    rows += rows[:5]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = {x.conv_id: x for x in chat.format_chats(turns).withColumn("told", chat.read_turns("formatted")).collect()}
    want = defaultdict(list)
    for c, turn, role, text in rows:
        want[c].append((first_null(turn), role or "", text or ""))
    assert set(got) == set(want)
    for c, said in want.items():
        assert [(t.role, t.text) for t in got[c].told] == [x[1:] for x in sorted(said)]
        assert sum(s.loss for s in got[c].segments) == sum(x[1] == "assistant" for x in said)
    digests = {x.conv_id: x for x in chat.chat_digests(turns).collect()}
    for c, said in want.items():
        learnt = "".join(x[2] for x in sorted(said) if x[1] == "assistant")
        assert digests[c].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        assert digests[c].n_turns == len(said)
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_pipeline_drops_copies_whose_ids_are_null_or_shared(spark):
    base, other = prose(1, 300), prose(2, 300)
    texts = [base, base.replace(" ", "\n", 3), base + " more", other]
    rows = [(i, t) for i in (None, 7) for t in texts]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(r.text for r in exact.collect()) == sorted([base, base + " more", other])
    near = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert near.columns == docs.columns and {r.text == other for r in near.collect()} == {True, False} and near.count() == 2


def test_pipeline_mixes_sources_that_share_ids(spark):
    rows = [(k, f"{source} " * 10, source, k) for k in range(60) for source in ("a", "b", "c")]
    docs = spark.createDataFrame([(i, f"{i} {t}", s, c) for i, t, s, c in rows], "doc_id int, text string, source string, copies int")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = {r.source: 11 * r["count"] for r in mixed.groupBy("source").count().collect()}
    # All 1,980 words by weights 5, 2 and 1, to the nearest document.
    assert taken == {s: pytest.approx(1980 * w / 8, abs=11) for s, w in zip("abc", (5, 2, 1))}


def test_spans_of_repeated_rows_are_collected_once(spark):
    text = prose(1, 200)
    docs = spark.createDataFrame([(1, text)] * 40 + [(2, prose(2, 100))], "doc_id bigint, text string")
    found = Counter((r.doc_id, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs).collect())
    assert found == {(1, len(text.encode()), 1): 40, (2, 0, 0): 1}
