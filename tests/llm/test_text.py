"""Operators on texts, compared with plain versions on small rows made up for the tests."""

import hashlib
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from casewise.llm import bpe, exact, jaccard, language, licenses, lines, mixing

WORDS = "the of and river stone light under green window paper".split()
LONG = " ".join(WORDS[i * i % 10] + str(i % 7) for i in range(300))
ODD = [(1, None), (2, ""), (3, "  \n \t  "), (None, "no id"), (4, "Same text here"),
       (5, "same TEXT here"), (5, "same TEXT here"), (6, LONG), (7, LONG + " end"),
       (8, "it's  ÄÖ 日本語 ½²  12 ?? x\x1cy\0z \r\n\r\n q "), (9, "All rights reserved.")]


def encoder():
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks=bpe.read_ranks(bpe.default_ranks()))


def test_bpe_equals_the_tokenizer_and_decodes(docs):
    plain = encoder()
    both = bpe.decode(bpe.encode(docs(ODD), bpe.default_ranks()), bpe.default_ranks())
    got = Counter((r["doc_id"], tuple(r["token_ids"]), bytes(r["decoded"]))
                  for r in both.collect())
    assert got == Counter((i, tuple(plain.encode_ordinary(t or "")), (t or "").encode())
                          for i, t in ODD)


def test_bpe_ids_do_not_depend_on_the_block_size(docs):
    rows = [(i, f"word {i} and the same words again " * 5) for i in range(40)]  # made up
    whole, small = (sorted(map(tuple, bpe.encode(docs(rows), bpe.default_ranks(), block_pieces=n)
                               .collect())) for n in (None, 50))
    assert small == whole and len(whole) == 40


def test_bpe_splits_hot_words_over_blocks(docs, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_PIECES", 50)
    rows = [(i, " the" * (i * 40) + f" w{i}") for i in range(40)]
    got = {r["doc_id"]: r["token_ids"] for r in
           bpe.encode(docs(rows), bpe.default_ranks()).collect()}
    plain = encoder()
    assert got == {i: plain.encode_ordinary(t) for i, t in rows}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups_by_text(docs):
    rows = ODD + [(10, "ä"), (11, "Ä")]
    got = Counter(tuple(r) for r in exact.mark_copies(
        docs(rows), exact.ascii_lower(F.coalesce("text", F.lit(""))), capacity=1).collect())
    want = Counter()
    for i, t in rows:
        ids = [j for j, u in rows if lower(u) == lower(t)]
        keep = max((j for j in ids if j is not None), default=None)
        want[i, keep, len(ids), i == keep, hashlib.sha256(lower(t).encode()).hexdigest()] += 1
    assert got == want


def test_directory_splits_overfull_buckets_only(spark):
    hashes = [(h << 48,) for h in [*range(8), 40000 - 65536]]
    slots = exact.directory(spark.createDataFrame(hashes, "hash long"), 4).collect()
    depth = {r["slot"]: r["bucket"]["depth"] for r in slots}
    assert depth[40000] == 1 and depth[0] == depth[7] == 14


def components_by_all_pairs(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        grams = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
        sets.append(grams or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None),
                    default=None) for g in group}
    return Counter((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group))


def test_jaccard_finds_all_links(docs):
    """Chains of edited copies and unrelated texts that share a passage."""
    base = [f"w{i * 37 % 101}" for i in range(60)]
    rows = list(ODD)
    for n in range(30):
        edited = list(base)
        edited[n % 60:n % 60 + n // 6] = [f"x{n}"] * (n // 6)
        rows.append((100 + n, " ".join(edited)))
        rows.append((200 + n, " ".join([f"y{n}.{k}" for k in range(n)] + base[:30])))
    got = Counter(tuple(r)[:3] for r in jaccard.near_duplicates(docs(rows)).collect())
    assert got == components_by_all_pairs(rows)


def test_jaccard_keeps_one_of_each(docs):
    kept = jaccard.keep_one_of_each(docs(ODD))
    assert kept.columns == docs(ODD).columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([None, 1, 2, 3, 4, 6, 8, 9])


def test_jaccard_keeps_other_texts_under_one_id(docs):
    rows = [(None, "one text"), (None, "another text"), (7, "a third"), (7, "a fourth"),
            (8, "a third"), (None, "a fourth"), (9, ""), (9, None), (None, ""), (None, "")]
    kept = jaccard.keep_one_of_each(docs(rows)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter(rows[:4] + rows[6:])


def test_license_phrases_stand_where_reported(docs):
    rows = ODD + [(20, "CC BY, cc-by; cc x by"), (21, "General  Public\nLicense cc"),
                  (22, "Released under the (very own) MIT License"), (23, "all rights")]
    got = {r["doc_id"]: r for r in licenses.scan(docs(rows)).collect()}
    assert [got[20][c] for c in ("n_words", "n_base", "first_word", "last_word")] == [7, 2, 0, 2]
    assert (got[20]["base_labels"], got[21]["base_labels"]) == ("cc-by", "gpl")
    assert got[9]["labels"] == "reserved" and got[9]["score"] == 1.0
    assert (got[22]["n_base"], got[22]["first_word"], got[23]["labels"]) == (0, None, "")
    assert got[1]["n_words"] == got[2]["n_words"] == 0 and got[3]["score"] == 0.0
    assert len(licenses.scan(docs(rows)).collect()) == len(rows)


def test_license_spans_hold_the_words_of_a_notice_in_order(docs):
    notice = next(n for n in licenses.NOTICES if n.startswith("redistribution")).split()
    edited = notice[:6] + ["perhaps"] + notice[6:14] + ["or", "so"] + notice[14:]
    rows = [(1, "MIT License MIT License MIT License"), (2, " ".join(edited)),
            (3, "the mit license, under the table, released under"), (4, "MIT License " * 5000),
            (5, "MIT License. Released under the MIT License, " * 3)]
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.scan(docs(rows)).collect()}
    assert got[1] == got[4] == ("", 0.25) and got[3][0] == ""
    assert got[2][0] == "bsd" and 0.7 <= got[2][1] < 1 and got[5] == ("mit", 1.0)


@pytest.mark.parametrize("stage", [lines.keep_fresh_text, jaccard.keep_one_of_each,
                                   mixing.keep_sampled, language.keep_identified])
def test_stages_leave_columns_of_any_name_alone(docs, stage):
    names = ["_key", "_removed", "_tokens", "_topic", "_chunks", "_copy", "a.b", "_others"]
    rows = docs([(i, f"{LONG} {i} {w} " * (i % 3 + 1)) for i, w in enumerate(WORDS * 3)])
    marked = rows.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    found = stage(marked)
    assert found.columns == marked.columns
    kept = found.collect()
    assert all(r[name] == f"{name}{r['doc_id']}" for r in kept for name in names)


def test_lines_lose_repeated_passages_only(docs):
    passage = " ".join(f"p{i}" for i in range(60))
    block = "\n".join(f"shared line {i}" for i in range(12))
    rows = [(1, f"a\n{passage}\nb"), (2, f"{passage}\nc"), (3, f"x\n{block}\ny"),
            (4, f"other start\nand more\n{block}"), (5, "b"), (6, "b"), (7, None), (8, "")]
    found = {r["doc_id"]: r for r in lines.drop_repeated_passages(docs(rows)).collect()}
    assert [found[i]["text"] for i in (1, 2, 3, 5, 6, 7, 8)] == [
        rows[0][1], "c", rows[2][1], "b", "b", None, ""]
    assert found[4]["text"].startswith("other start\nand more") and found[4]["_removed_chunks"]
    assert found[2]["n_chars"] == 1 and found[2]["row"] == "extra"
    left = lines.keep_fresh_text(docs([(1, passage), (2, passage), (3, None)]))
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3]


def test_lines_lose_whole_passages_of_short_lines(docs):
    """Wherever a passage of fifty words or more stands, all its lines go and no others."""
    rows, want = [], {}
    for n in range(40):
        size = 2 + n % 9
        passage = [" ".join(f"s{n}.{k}.{w}" for w in range(-(-54 // size))) for k in range(size)]
        passage.insert(1, "")
        rows.append((n, "\n".join([f"before {n}", *passage, f"after {n}"])))
        rows.append((100 + n, "\n".join([f"other {n}", "start", *passage, f"end {n}"])))
        want |= {n: rows[-2][1], 100 + n: f"other {n}\nstart\nend {n}"}
    found = lines.drop_repeated_passages(docs(rows)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == want


def test_lines_compare_bytes_where_digests_are_equal(docs, monkeypatch):
    monkeypatch.setattr(lines.F, "md5", lambda text: F.lit("00"))
    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in ("one", "two", "one")]
    found = lines.drop_repeated_passages(docs(list(enumerate(texts)))).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {0: texts[0], 1: texts[1], 2: ""}


def test_language_is_learned_and_odd_texts_are_unknown(docs):
    def sample(words, start):
        return [(i, " ".join(words[(i * k + k * k) % len(words)] for k in range(1, 30)))
                for i in range(start, start + 60)]

    german = "der und nicht schön über wird straße auch mehr zwischen".split()
    train = docs(sample(WORDS, 0)).union(docs(sample(german, 100), lang="de"))
    model = language.train(train)
    tests = [(900, "green stone window"), (901, "nicht schön zwischen"), (902, None), (903, "12 ?")]
    found = {r["doc_id"]: r for r in language.identify(docs(tests), model).collect()}
    assert [found[i]["lang_pred"] for i in range(900, 904)] == ["en", "de", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.keep_identified(train).columns == train.columns


def test_mixing_meets_its_targets(docs):
    rows = [(i, "word " * (1 + i % 9)) for i in range(900)]
    both = docs(rows).union(docs([(1000 + i, "mot " * 3) for i in range(90)], "fr", None))
    found = mixing.mix(both)
    assert found.count() == 990
    totals = {r["lang"]: r for r in found.withColumn(
        "_mass", F.col("_tokens") * F.col("_probability") * F.col("_weight")).groupBy("lang").agg(
        F.sum("_mass").alias("mass"), F.sum("_tokens").alias("tokens"),
        F.avg(F.col("_kept").cast("int")).alias("kept"),
        F.avg("_probability").alias("p")).collect()}
    want = {k: r["tokens"] ** mixing.EVENNESS for k, r in totals.items()}
    for name, row in totals.items():
        share = row["mass"] / sum(r["mass"] for r in totals.values())
        assert share == pytest.approx(want[name] / sum(want.values()), rel=1e-6)
        assert row["kept"] == pytest.approx(row["p"], abs=0.15)


def test_sample_has_target_shares_of_small_groups(docs):
    both = docs([(i, "word word word word word") for i in range(2000)]).union(
        docs([(5000 + i, "mot mot") for i in range(50)], "fr"))
    kept = Counter()
    for row in mixing.keep_sampled(both).collect():
        kept[row["lang"]] += len(row["text"].split())
    want = 100 ** mixing.EVENNESS / (100 ** mixing.EVENNESS + 10000 ** mixing.EVENNESS)
    assert kept["fr"] / kept.total() == pytest.approx(want, rel=0.15)


@pytest.mark.parametrize("operator", [
    lambda d: bpe.encode(d, bpe.default_ranks()), jaccard.keep_one_of_each, licenses.scan,
    lines.keep_fresh_text, language.keep_identified, mixing.keep_sampled,
    lambda d: exact.mark_copies(d, F.col("text"))])
def test_empty_tables_give_no_rows(docs, operator):
    assert operator(docs([])).count() == 0
