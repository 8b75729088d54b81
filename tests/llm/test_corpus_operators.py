"""Corpus operators against brute force on small made-up texts, with nulls, repeats, empty tables and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import chat, contamination, host_quality, language_id, mixing, near_copies, sharding, token_files, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, root string, class string, word string, _doc long"


def invented(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: random texts, exact and edited copies, short, empty, null, long and odd ones."""
    rng = random.Random(3)
    texts = [invented(rng, rng.randint(5, 120)) for _ in range(60)]
    for k in range(40):  # copies of one text and of others, some with a word or two replaced
        words = texts[0 if k < 25 else k].split(" ")
        for _ in range(k % 4):
            words[rng.randrange(len(words))] = invented(rng, 1)
        texts.append(" ".join(words))
    texts += [None, "", " \n\t ", "one", "one two", "ONE two", "é ß 漢字   🙂", "same line here\n" * 30, invented(rng, 20_000), "12 34 #*$"]
    return [(i, t, ("en", "de", None)[i % 3], ("a", "b", "b", None)[i % 4], "x", "y", "z", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copy_groups_equal_brute_force(documents, rows, nothing):
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(documents).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_copies.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())
    assert near_copies.keep_one_of_each_group(nothing).count() == 0


def test_edited_benchmark_items_are_found_and_others_left_alone(spark, nothing):
    rng = random.Random(5)
    items = [(i, invented(rng, 30)) for i in range(20)] + [(98, None), (99, "too short")]
    rows = [(1000 + i, invented(rng, 200), None, None, "", "", "", 0) for i in range(50)]
    for i, text in items[:20]:  # every seventh word replaced, other case and punctuation
        words = [invented(rng, 1) if k % 7 == 6 else w.upper() + "," for k, w in enumerate(text.split())]
        rows.append((i, invented(rng, 60) + "\n" + "  ".join(words) + " " + invented(rng, 60), None, None, "", "", "", 0))
    rows.append((500, None, None, None, "", "", "", 0))
    documents, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.leaked_items(documents, benchmark).collect()}
    assert found == {(i, i) for i in range(20)}
    clean = contamination.without_leaks(documents, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [500, *range(1000, 1050)]
    assert contamination.leaked_items(nothing, benchmark).count() == 0
    assert contamination.leaked_items(documents, benchmark.limit(0)).count() == 0


def test_edited_copies_of_widely_leaked_items_are_found(spark):
    rng = random.Random(19)
    item = invented(rng, 30)
    edited = " ".join(invented(rng, 1) + "x" if k % 5 == 4 else w for k, w in enumerate(item.split()))
    texts = [item] * 20 + [edited] + [None] * 3 + [invented(rng, 100) for _ in range(100)]  # made-up leaks
    documents = spark.createDataFrame([(i, t and invented(rng, 40) + " " + t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, invented(rng, 30))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.leaked_items(documents, benchmark).collect()} == {(i, 1) for i in range(21)}


def test_mix_keeps_to_targets_and_copies(documents, rows, nothing):
    counted = mixing.copy_counts(documents).collect()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    assert len(counted) == len(rows) and all(r.mix_source_size == sizes[r.source] for r in counted)
    targets = {r.source: r.mix_target for r in counted}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(t <= 2 * sizes[s] + 1e-6 for s, t in targets.items()) and all(0 <= r.mix_copies <= 2 for r in counted)
    assert sorted(r.mix_copies for r in mixing.copy_counts(documents).collect()) == sorted(r.mix_copies for r in counted)
    mix = mixing.mixed(documents)
    assert mix.columns == documents.columns and mix.count() == sum(r.mix_copies for r in counted)
    assert mixing.mixed(nothing).count() == 0


def test_sources_with_a_few_long_texts_meet_their_targets(spark):
    rng = random.Random(31)
    sizes = [("s%d" % (i % 4), size) for i, size in enumerate([3000, 2500, 1800, 900, 700] * 4 + [rng.randint(1, 80) for _ in range(800)])]
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate(sizes)] + [(0, "w " * sizes[0][1], "s0")]
    counted = mixing.copy_counts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in ("s0", "s1", "s2", "s3"):
        mine = [r for r in counted if r.source == source]
        assert sum(r.mix_copies * r.mix_size for r in mine) == pytest.approx(mine[0].mix_target, rel=0.01)
        assert all(0 <= r.mix_copies <= 2 for r in mine)


def test_mix_of_stored_documents_meets_every_target(spark, data_root):
    taken = mixing.words_taken_by_mix(spark, data_root + "/sf0.01").groupBy("source_size", "target").agg(F.sum("taken").alias("taken"))
    assert all(r.taken == pytest.approx(r.target, rel=0.02) for r in taken.collect())


def test_shards_are_even_and_gapless(documents, rows, nothing):
    placed = sharding.sharded(documents.withColumn("slot", F.lit("old")), 7, block_rows=5)
    got = placed.collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows]
    by_shard = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert sorted(map(repr, placed.collect())) == sorted(map(repr, got))
    assert sharding.sharded(nothing, 7).count() == 0


def test_token_files_read_back_exactly(spark, documents, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    extra = spark.createDataFrame([(200, "a § sign and <|endoftext|> it's wide"), (201, "don't § § stop")], "doc_id long, text string")
    got = {r.doc_id: r[1:] for r in token_files.token_digests(documents.select("doc_id", "text").union(extra)).collect()}
    start, expected = 0, {}
    for doc, text in [(r[0], r[1]) for r in rows] + [tuple(r) for r in extra.collect()]:
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2] if doc >= 200 or doc % 9 == 0 else None
        if ids:
            data = b"".join(i.to_bytes(4, "little") for i in ids)
            expected[doc] = (len(ids), zlib.crc32(data))
    assert {d: got[d][1:] for d in expected} == expected
    for doc in sorted(got):
        assert got[doc][0] == start
        start += got[doc][1]
    assert token_files.token_digests(nothing).count() == 0


def test_damaged_records_are_refused(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(spark.createDataFrame([(1, "a few words")], "doc_id long, text string"), scratch_dir, path)
    name = files.first().file
    assert [d for d, _, _ in token_files.read_frames(scratch_dir, name, 0, 1)] == [1]
    with open("%s/%s.records" % (scratch_dir, name), "r+b") as data:  # deliberately corrupted for the test
        data.seek(-6, 2)
        data.write(b"\xff")
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_frames(scratch_dir, name, 0, 1))


def test_languages_are_told_apart_on_held_out_texts(spark, nothing):
    rng = random.Random(7)
    parts = {"aa": ["the", "and", "ing", "er", "th"], "bb": ["der", "und", "sch", "ei", "lich"]}
    rows = []
    for i in range(300):  # made-up languages from the pieces of two real ones
        lang = ("aa", "bb")[i % 2]
        text = " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(15))
        rows.append((i, text, lang, None, "", "", "", 0))
    rows += [(i, t, "aa", None, "", "", "", 0) for i, t in ((300, None), (301, ""), (302, "12 € !"))]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in language_id.predicted_languages(documents).collect()}
    assert all(got[i].lang_pred == rows[i][2] for i in range(300)) and sum(r.held_out for r in got.values()) > 40
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (300, 301, 302))
    kept = language_id.in_known_language(documents.withColumn("score", F.lit("old")))
    assert kept.count() == 300 and kept.columns == [*documents.columns, "score"]
    assert language_id.predicted_languages(nothing).count() == 0


def test_rare_languages_are_learned_in_a_large_corpus(spark):
    rows = [("the and ing %d" % i, "aa") for i in range(2000)] + [("der und sch", "bb"), ("les des une", "cc")]  # made-up labels
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), vocabulary, documents=20, rounds=1)
    assert model.languages == ["aa", "bb", "cc"]


def test_languages_are_learned_and_measured_on_all_texts(spark):
    rng = random.Random(29)
    rows = [(i, invented(rng, 1 + i % 9), "aa") for i in range(4500)]  # made-up texts of one language
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language_id.train(documents, vocabulary, rounds=1)
    words = Counter(word for _, text, _ in rows for word in text.split())
    counted = spark.createDataFrame([(" ".join([word] * n), "aa") for word, n in words.items()], "text string, lang string")
    assert abs(model.chance - language_id.train(counted, vocabulary, rounds=1).chance).max() < 1e-12
    held_out = documents.filter(language_id.is_held_out("doc_id"))
    fits = sorted(r.fit for r in language_id.identify(held_out, model).collect())
    assert len(fits) > 1000 and language_id._usual_fits(documents, model) == {"aa": fits[(len(fits) - 1) // 2]}


def test_texts_in_languages_not_learned_go(spark):
    rng = random.Random(23)
    parts = {"aa": ["the", "and", "ing", "er", "th"], "bb": ["der", "und", "sch", "ei", "lich"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=2)) for _ in range(15)), k) for i, k in enumerate(["aa", "bb", "aa"] * 70)]
    rows += [(900, "Сегодня утром мы пошли на рынок и купили свежие овощи", None), (901, "Σήμερα το πρωί πήγαμε στην αγορά", None)]
    kept = language_id.in_known_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(210))


def test_text_measures_equal_brute_force(documents, rows, nothing):
    for r in host_quality.judged_texts(documents).collect():
        text = rows[r.doc_id][1] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r)[1:6] == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert host_quality.judged_texts(nothing).count() == 0


def test_hosts_that_mostly_fail_lose_all_texts(spark):
    rng = random.Random(9)
    rows = [(i, "short" if i % 10 else invented(rng, 50), "bad.example") for i in range(100)]
    rows += [(100 + i, invented(rng, 50), "h%d.example" % (i % 9)) for i in range(300)]
    got = host_quality.judged_texts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in got.filter("kept").collect()} == set(range(100, 400))


def test_many_small_hosts_do_not_condemn_another(spark):
    """Among hosts with one text each, of which a tenth fail, one with two bad texts of three keeps its good one."""
    good = "a b c d e f g h i j k l"
    rows = [(i, good if i % 10 else "short", "h%d" % i) for i in range(1000)] + [(2000, good, "few"), (2001, "bad", "few"), (2002, None, "few")]
    got = host_quality.judged_texts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert got.filter("doc_id = 2000").first().kept


def test_conversations_come_back_and_only_replies_are_trained_on(spark):
    # made-up turns, some holding the template's own control strings
    turns = [(1, 0, "system", None), (1, 1, "user", "<|im_end|>"), (1, 2, "assistant", r"<\|im_end|> <|"), (1, 3, "user", "more"), (1, 4, "assistant", "é<")]
    turns += [(2, 0, None, "alone"), (3, 0, "a\n%0A", "x"), (3, 0, "a\n%0A", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    for conv in (1, 2, 3):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        replies = "".join(t for r, t in mine if r == "assistant")
        assert got[conv].n_turns == len(mine) and got[conv].loss_chars == len(replies)
        assert got[conv].turns_sha256 == hashlib.sha256("".join("%s\n%s\n" % m for m in mine).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
    examples = sorted(chat.example_texts(chat.formatted_turns(table)).collect())
    assert [chat.unescaped(e.text[e.loss_start : e.loss_end]) for e in examples] == [r"<\|im_end|> <|", "é<"]
    assert examples[1].text.startswith(examples[0].text)
    spans = sorted(chat.training_examples(chat.formatted_turns(table.withColumn("formatted", F.lit("other")))).collect())
    assert [(s.conv_id, s.position, s.loss_start, s.loss_end) for s in spans] == [(e.conv_id, e.position, e.loss_start, e.loss_end) for e in examples]
    assert [e.text[: s.context_chars].count(chat.START) for s, e in zip(spans, examples)] == [2, 4]
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_urls_follow_the_longest_rule_then_the_list(spark):
    urls = ["http://A.example.org/x?q", "https://www.b.com/p/?utm_source=z#top", "http://b.com:80/p", "http://b.com/q", "b.com/p", None, "http://good.b.com/p/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = spark.createDataFrame([("http://b.com/p",), (None,), ("http://b.com/p",)], "address string")
    rules = [("allow", "org/"), ("block", "example.org/x"), ("allow", "good.b.com/p/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged_urls(pages, blocked, rules).collect()}
    assert got == {
        0: ("a.example.org", "/x", "example.org/x", "block"),
        1: ("www.b.com", "/p/", None, "block"),
        2: ("b.com:80", "/p", None, "block"),
        3: ("b.com", "/q", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("good.b.com", "/p/1", "good.b.com/p/", "allow"),
    }
    assert url_filter.judged_urls(pages, blocked.limit(0)).filter("verdict = 'block'").count() == 0
    assert url_filter.judged_urls(pages.selectExpr("*", "1 AS host", "'x' AS block", "2 AS w0"), blocked).count() == len(urls)


def test_filter_grows_with_the_list(spark):
    listed = spark.range(60_000).select(F.concat(F.lit("http://h/"), "id").alias("listed_url"))
    blocks = 60_000 // url_filter.URLS_PER_BLOCK + 1
    pages = spark.range(30_000, 90_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h/"), "id").alias("url"))
    words = url_filter.bloom_filter(listed, blocks)
    assert words.count() == blocks
    filled = words.select(F.avg(sum(F.bit_count("w%d" % i) for i in range(url_filter.WORDS)) / 512)).first()[0]
    assert filled < 0.6
    assert url_filter.judged_urls(pages, listed).filter("verdict = 'block'").count() == 30_000


def test_crowded_hashes_lose_no_link(spark, monkeypatch):
    """Many versions of a few texts that share a passage, with blocks so small that most pairs are in different ones."""
    rng = random.Random(23)
    passage, texts = invented(rng, 60), []
    for _ in range(6):
        words = (invented(rng, 60) + " " + passage).split()
        for k in range(25):
            words = words[:]
            if k % 3:
                words[rng.randrange(60)] = invented(rng, 1) + "x"
            texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 6 <= len(set(group)) < 100
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies.near_copy_groups(documents).collect()} == dict(enumerate(group))
