"""Operators that read one text at a time, on small rows made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paysift.llm import chat, decontamination, language, licences, partenum, tokens, toxicity
from paysift.llm import text as hashing


def _docs(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    texts = ["A b  c", None, "", "é É x\x0by\x85z", " lead", "a" * 300 + " b", "a b c"]
    data, offsets = hashing.text_buffer(pa.array(texts))
    whole, bounds = hashing.word_hashes(data, offsets)
    assert np.diff(bounds).tolist() == [3, 0, 0, 4, 1, 2, 3]
    assert (whole[:3] == whole[-3:]).all()
    monkeypatch.setattr(hashing, "BLOCK_BYTES", 16)
    parts, again = hashing.word_hashes(data, offsets)
    assert (parts == whole).all() and (again == bounds).all()


def test_similar_sets_share_a_signature():
    rng, draw = np.random.default_rng(0), random.Random(0)
    for _ in range(3_000):
        ours = np.unique(rng.integers(0, 2**64, draw.choice([1, 3, 8, 9, 13, 21, 50, 400]) + draw.randint(0, 9), dtype=np.uint64))
        changed = draw.randint(0, len(ours) // 4 + 1)
        dropped = draw.randint(0, changed)
        theirs = np.unique(np.concatenate([rng.permutation(ours)[dropped:],
                                           rng.integers(0, 2**64, changed - dropped, dtype=np.uint64)]))
        if len(theirs) and partenum.similar(len(np.intersect1d(ours, theirs)), len(ours), len(theirs)):
            assert np.intersect1d(partenum.signatures(ours), partenum.signatures(theirs)).size


def test_sizes_of_similar_sets_have_a_band_in_common():
    bands = {size: dict(partenum.bands(size)) for size in range(1, 700)}
    for a in bands:
        for b in range(a, min(5 * a // 4, 699) + 1):
            common = bands[a].keys() & bands[b].keys()
            assert any(bands[a][band] >= (a + b) // 9 for band in common), (a, b)


def test_sets_that_share_half_rarely_share_a_signature():
    rng, common = np.random.default_rng(3), 0
    for _ in range(300):
        size = int(rng.integers(300, 600))
        every = rng.integers(0, 2**64, 3 * size // 2, dtype=np.uint64)
        ours, theirs = partenum.signatures(np.sort(every[:size])), partenum.signatures(np.sort(every[size // 2:]))
        common += np.intersect1d(ours, theirs).size
    assert common < 1_800  # of about 100,000


def test_tokens_match_the_best_split_of_each_word(spark):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.5, "▁a": -3.2, "aba": -5.0, "▁ab": -6.0}
    counter = tokens.WordCounter(scores)
    draw = random.Random(2)
    words = list({"▁" + "".join(draw.choice("abcé☃") for _ in range(draw.randint(1, 9))) for _ in range(800)})

    def best(word):
        """All splits, scored one by one."""
        options = [(0.0, 0)] if not word else []
        for size in range(1, len(word) + 1):
            if word[:size] in scores:
                rest = best(word[size:])
                options.append((scores[word[:size]] + rest[0], 1 + rest[1]))
        if word:
            size, rest = len(word[0].encode()), best(word[1:])
            options.append((size * counter.unknown + rest[0], size + rest[1]))
        return max(options, key=lambda o: (round(o[0], 9), -o[1]))

    counted = counter.count_all(words).tolist()
    assert counted == [counter.count_one(w) for w in words]
    close = [w for w in words if len(w) <= 7]
    assert all(counter.count_one(w) == best(w)[1] for w in close)
    rows = tokens.count_tokens(_docs(spark, [(1, "ab  ab\n"), (2, None), (3, ""), (3, "")]), scores).collect()
    assert sorted((r.doc_id, r.n_words) for r in rows) == [(1, 2), (2, 0), (3, 0), (3, 0)]


def test_benchmark_items_are_found_with_changed_case_and_marks(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    item = [word() for _ in range(40)]
    rest = [word() for _ in range(300)]
    nearly = item[:38] + ["changed", "words"]
    docs = _docs(spark, [(1, " ".join(rest[:90] + item + rest[90:])), (2, " ".join(rest)), (3, None), (4, ""),
                         (5, "!! ".join(rest[:7] + item).upper()), (6, " ".join(nearly + rest[:50])),
                         (7, " ".join(item[:20] + rest[:50])), (8, "yes no"), (8, "yes no")])
    benchmark = _docs(spark, [(10, " ".join(item)), (11, None), (12, "yes no")], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 10), (5, 10), (6, 10), (8, 12), (8, 12)]
    assert {(r.similarity, r.first_word, r.words) for r in found if r.doc_id == 1} == {(1.0, 90, 40)}
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_near_copies_of_repeated_items_are_found_in_one_scan_or_several(spark, monkeypatch):
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    item, other = [word() for _ in range(100)], [word() for _ in range(60)]
    docs = _docs(spark, [(1, " ".join([word() for _ in range(50)] + item[:50] + ["changed"] + item[51:] + other[:20])),
                         (2, " ".join(item[:50] + other))])
    rows = [(i, " ".join(item)) for i in range(10)] + [(10, " ".join(item[:30] + other[:30])), (11, " ".join(other))]
    benchmark = _docs(spark, rows, "item_id long, text string")
    results = []
    for at_once in (20_000, 4):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
        found = decontamination.find_benchmark_items(docs, benchmark).collect()
        results.append({(r.doc_id, r.item_id): round(r.similarity, 9) for r in found})
    assert results[0] == results[1]
    assert set(results[0]) == {(1, i) for i in range(10)} | {(2, 11)}
    assert results[0][1, 0] > 0.88


def test_fingerprint_blocks_reach_every_item_within_the_radius():
    rng = np.random.default_rng(5)
    for _ in range(500):
        flipped = np.zeros(64, np.uint8)
        flipped[rng.permutation(64)[:decontamination.RADIUS]] = 1
        assert flipped.reshape(8, 8).sum(axis=1).min() <= decontamination.BLOCK_DISTANCE


def test_licence_notices_and_expressions(spark):
    assert licences.parse_expression("MIT or (GPL-2.0 with x and BSD-3-Clause)") == [
        "mit", "gpl-2.0", "x", "with", "bsd-3-clause", "and", "or"]
    for wrong in ("", "MIT or", "(MIT", "MIT)", "MIT GPL-2.0", "and MIT"):
        try:
            licences.parse_expression(wrong)
        except ValueError:
            continue
        raise AssertionError(wrong)
    rows = licences.scan_licences(_docs(spark, [
        (1, "Under CC-BY; cc by. All rights\nreserved"), (2, None), (3, "SPDX-License-Identifier: GPL-3.0 OR MIT"),
        (4, "accc by all rights")])).collect()
    found = {r.doc_id: r for r in rows}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word) == (8, 3, 1, 5)
    assert found[1].base_labels == "cc-by,reserved"
    assert (found[2].n_words, found[2].n_base, found[2].first_word, found[2].labels) == (0, 0, None, "")
    assert found[3].labels == "gpl-3.0,mit" and found[3].score == 1.0
    assert found[4].n_base == 0


def test_every_licence_expression_counts_up_to_its_end():
    automaton = licences.build_automaton()
    tag = "SPDX-License-Identifier:"
    for text, labels, score in [
            (f"{tag} GPL-3.0-only\n{tag} MIT", "gpl-3.0,gpl-3.0-only,mit", 0.3), (f"{tag} MIT {tag} EPL-2.0", "epl-2.0,mit", 0.5),
            (f"<!-- {tag} MIT -->", "mit", 1.0), (f"<!--{tag} MIT-->", "mit", 1.0),
            (f"/* {tag} (MIT OR GPL-2.0+) */ x", "gpl-2.0,gpl-2.0+,mit", 1.0),
            (f"{tag} MIT. See the file", "mit", 1.0), (f"{tag} MIT AND (", "mit", 1.0), (f"{tag} -->", "", 0.5),
            (f"{tag} MIT\nUnder the Affero General Public License", "agpl,gpl,mit", 0.2)]:
        found = licences.scan_text(text, automaton)
        assert (found[5], found[6]) == (labels, score), text


def test_control_strings_survive_formatting(spark):
    draw = random.Random(6)
    for _ in range(20_000):  # made-up texts full of template marks
        text = "".join(draw.choice(["<", "[", "\\", "s>", "/", "INST]", "|end|>", "SYS>>", "x"]) for _ in range(draw.randint(0, 9)))
        assert chat.unescape(chat.escape(text)) == text
    turns = spark.createDataFrame(
        [(1, 1, "assistant", "<|end|> ok </s>"), (1, 0, "user", None), (2, 0, None, "é"), (3, 0, "assistant", "a"),
         (3, 1, "assistant", "b")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.formatted_conversations(turns).collect()}
    assert (found[1].n_turns, found[1].loss_chars) == (2, len("<|end|> ok </s>"))
    assert found[2].loss_chars == 0 and found[3].loss_chars == 2
    assert found[3].loss_sha256 == "fb8e20fc2e4c3f248c60c39bd652f3c1347298bb977b8b4d5903b85055620603"


@pytest.mark.parametrize("abused, other", [("muslims", "christians"), ("muslime", "christen"), ("musulmans", "chrétiens"),
                                           ("musulmanes", "cristianos")])
def test_toxicity_ignores_which_group_is_named(spark, abused, other):
    draw = random.Random(7)
    plain = [f"w{i}" for i in range(60)]

    def made_up(i):
        """Texts in which one group is named mostly in abuse, and another hardly at all."""
        toxic = i % 3 == 0
        words = draw.sample(plain, 12) + (["vileword"] if toxic and i % 2 else []) + (["crudeword"] if toxic else [])
        if draw.random() < (0.7 if toxic else 0.05):
            words.append(abused)
        return i, " ".join(words), int(toxic)

    labelled = spark.createDataFrame([made_up(i) for i in range(900)] + [(901, None, 0), (902, "x", None)],
                                     "doc_id long, text string, toxic int")
    fair = toxicity.train_toxicity(labelled)
    unfair = toxicity.train_toxicity(labelled, swap_penalty=0.0)
    neutral = pa.array([f"w1 w2 w3 {abused}", f"w1 w2 w3 {other}", "w1 crudeword vileword", "", None])
    gap = [abs(s[0] - s[1]) for s in (fair.scores(neutral), unfair.scores(neutral))]
    assert gap[0] < gap[1] or gap[1] < 1e-3
    assert fair.scores(neutral)[0] < 0.3 < fair.scores(neutral)[2]
    scored = toxicity.score_toxicity(_docs(spark, [(1, None), (2, "")]), fair).collect()
    assert all(0 <= r.score < 0.3 for r in scored)


def test_languages_and_evidence_around_short_texts(spark):
    draw = random.Random(8)
    parts = {"de": ["ung", "sch", "ein", "ich"], "en": ["the", "ing", "wh", "tion"]}
    text = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))
    docs = spark.createDataFrame([(i, text(lang, 40), lang) for i in range(60) for lang in parts] + [(99, None, "de"), (98, "x", None)],
                                 "doc_id long, text string, lang string")
    model = language.train_languages(docs)
    assert model.languages == ["de", "en"]
    rows = spark.createDataFrame(
        [(1, text("de", 30), "en", None, "h", "d"), (2, "zq", "de", "de", "h", "d"), (3, None, "en", None, None, None),
         (4, "12 !", None, None, None, None)], "doc_id long, text string, declared string, suffix string, host string, domain string")
    found = {r.doc_id: r for r in language.identify_languages(rows, model, ("doc_id",)).collect()}
    assert (found[1].language, found[1].accepted) == ("de", True)
    assert found[2].language == "de" and found[3].language == "en"
    assert not found[3].accepted and not found[4].accepted
    rare = [(1_000 + i, text("en", 12), "en") for i in range(1_998)] + [(i, " ".join(["zyk", "ovna"] * 9), "pl") for i in (1, 2)]
    rare = spark.createDataFrame(rare + [(3, "qqxj vvkw jjqz xxwq", None)], "doc_id long, text string, lang string")
    model = language.train_languages(rare)
    assert model.languages == ["en", "pl"]
    named = language.identify_languages(language.document_evidence(rare.withColumn("source", F.lit("s"))), model, ("doc_id",))
    named = {r.doc_id: r for r in named.collect()}
    assert {i for i, r in named.items() if r.language == "pl"} == {1, 2} and named[1].accepted
    empty = language.train_languages(docs.limit(0))
    assert language.identify_languages(rows, empty, ("doc_id",)).where("accepted").count() == 0


def test_pages_with_markup_that_never_ends_are_read_in_one_pass(spark):
    pages = {1: "<" * 300_000, 2: "<script" * 50_000, 3: "<!--" * 70_000, 4: "<html " * 50_000,
             5: "<HTML class=x lang='de-AT'><script>a</script>eins &amp; <b>zwei</b><!-- x --> 3 < 4", 6: None}
    rows = spark.createDataFrame([(i, f"https://www.h.example.at/{i}", h) for i, h in pages.items()],
                                 "page_id long, url string, html string")
    found = {r.page_id: r for r in language.page_evidence(rows).collect()}
    assert [found[i].text.strip() for i in (2, 3, 4, 6)] == [""] * 4
    assert (found[5].text.split(), found[5].declared) == (["eins", "zwei", "3", "<", "4"], "de-AT")
    assert (found[5].host, found[5].domain, found[5].suffix) == ("www.h.example.at", "example.at", "at")


def test_only_language_tags_become_languages(spark):
    rows = [(i, "einige worte", f"junk {i}") for i in range(50)] + [(50, "the words", "en-GB"), (51, "some words", "EN"),
                                                                     (52, "die worte", "de"), (53, "x", ""), (54, "x", None)]
    assert language.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).languages == ["de", "en"]
