"""Operators over document texts, compared with brute-force versions on small invented rows."""

import hashlib
import random
import re

import pytest
import tiktoken

from navpulse.llm import bpe, language, line_dups, near_dups, quality_rules, repeats, templates
from navpulse.llm.bpe import boundaries, cut_points

SCHEMA = "doc_id long, text string, kept string, text_2 string, id string"
BLANK = re.compile(r"[\x20\x09-\x0D]+")


def frame(spark, texts, parts=3):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, text, "x", "y", "z") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


@pytest.fixture(scope="module")
def texts():
    """Invented sentences with copies, edited copies, repeated lines and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgäé") for _ in range(rng.randint(1, 8)))
    line = lambda: " ".join(word() for _ in range(rng.randint(4, 14))).capitalize() + "."
    docs = ["\n".join(line() for _ in range(rng.randint(1, 9))) for _ in range(40)]
    for base in docs[:12]:
        docs.append(base)
        words = base.split(" ")
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = word()
            docs.append(" ".join(changed))
    docs.append(docs[3] + "\n" + docs[4])
    docs += [None, "", " \n\t ", "one", "one", "Two words", "a\n" * 300, "x" * 700, "ab" * 400, docs[0].upper(), "# # #\n| a | b | c |"]
    return docs


def words_of(text):
    return [word for word in BLANK.split(text or "") if word]


def test_near_duplicates(spark, texts):
    sets = []
    for text in texts:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and 100 * len(left & right) >= 85 * len(left | right):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_dups.near_duplicates(frame(spark, texts), 85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    assert len(got) == len(texts)


def test_copies_that_only_share_their_original(spark):
    """One made-up original and 1000 copies, edited in places so different that no two copies need be linked."""
    rng = random.Random(11)
    original = [f"w{i}" for i in range(250)]
    copies = [list(original) for _ in range(1000)]
    for i, copy in enumerate(copies):
        for k, at in enumerate(rng.sample(range(5, 245), 3)):
            copy[at] = f"new{i}x{k}"
    texts = [" ".join(words) for words in [*copies[:500], original, *copies[500:]]]
    sets = [{tuple(words[i : i + 5]) for i in range(246)} for words in map(str.split, texts)]
    linked = {i for i, words in enumerate(sets) if 100 * len(words & sets[500]) >= 85 * len(words | sets[500])}
    assert len(linked) == len(texts)
    got = near_dups.near_duplicates(frame(spark, texts), 85).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_remove_repeats(spark, texts):
    length = 40
    data = [(text or "").encode() for text in texts]
    seen = {}
    for i, text in enumerate(data):
        for at in range(len(text) - length + 1):
            seen.setdefault(text[at : at + length], []).append((i, at))
    covered = [set() for _ in data]
    for places in seen.values():
        if len(places) > 1:
            for i, at in places:
                covered[i].update(range(at, at + length))
    for batches in (1, 3, 6):
        got = {r.doc_id: r for r in repeats.remove_repeats(frame(spark, texts), length, batches).collect()}
        assert len(got) == len(texts)
        for i, text in enumerate(data):
            left = bytes(b for at, b in enumerate(text) if at not in covered[i])
            runs = sum(at - 1 not in covered[i] for at in covered[i])
            assert (got[i].n_bytes, got[i].n_removed, len(got[i].spans)) == (len(text), len(covered[i]), runs)
            assert bytes(got[i].kept) == left and got[i].kept_sha256 == hashlib.sha256(left).hexdigest()


def test_repeated_lines(spark, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        filled = [k for k, line in enumerate(lines) if line.strip(" \t\n\x0b\f\r")]
        gone = set()
        for at in range(len(filled) - 2):
            window = tuple(lines[k].strip(" \t\n\x0b\f\r") for k in filled[at : at + 3])
            if window in seen:
                gone.update(filled[at : at + 3])
            seen.add(window)
        left = None if text is None else "\n".join(line for k, line in enumerate(lines) if k not in gone)
        expected[i] = (len(filled), len(gone), left)
    got = line_dups.drop_repeated_lines(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in got} == expected
    assert any(removed for _, removed, _ in expected.values()) and len(got) == len(texts)


def test_quality_counts(spark, texts):
    got = {r.doc_id: r for r in quality_rules.judge_quality(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, lines = words_of(text), [line for line in (text or "").split("\n") if words_of(line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        counts = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_quality_removes_lines_then_judges(spark):
    good = "The committee met on Monday and agreed on a plan for the next year."
    other = "Its members will publish a summary before winter."
    menu = "Home | News | Sport | Weather | Contact"
    rows = [f"{menu}\n{good}\n{other}\nClick here to read our privacy policy.", f"{good}\n" + f"{menu}\n" * 4]
    first, second = quality_rules.judge_quality(frame(spark, rows)).orderBy("doc_id").collect()
    assert first.kept and first.clean_text == f"{good}\n{other}" and first.n_removed_lines == 2
    assert not second.kept


def test_quality_keeps_sentences_of_any_script_and_topic(spark):
    court = "The court ruled on Tuesday that the cookie policy of the company had broken the law."
    japanese = "吾輩は猫である。\n名前はまだ無い\nどこで生れたかとんと見当がつかぬ"
    hindi = "यह अच्छा है।"
    rows = [court, japanese, hindi, "Sign up for our newsletter\nHome\nメニュー"]
    got = [r.clean_text for r in quality_rules.judge_quality(frame(spark, rows)).orderBy("doc_id").collect()]
    assert got == [court, "吾輩は猫である。\nどこで生れたかとんと見当がつかぬ", hindi, ""]


def test_tokens_match_one_go_encoding(spark, texts):
    ranks = bpe.load_ranks()
    whole = tiktoken.Encoding("whole", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = [*texts, "word  two   3.5 it's \n\n end" * 60, "   " * 90, "a" * 300 + " b" * 200, "<|endoftext|> 日本語 😀" * 20]
    encoded = bpe.encode(frame(spark, odd), ranks, chunk=64, overlap=24)
    got = {r.doc_id: r for r in bpe.decode(encoded, ranks).collect()}
    assert len(got) == len(odd)
    for i, text in enumerate(odd):
        assert got[i].ids == whole.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()


def test_chunks_are_cut_where_scans_agree():
    text = "it's   a test, don't cut 1234567 here   now  " * 4
    heads = [[at + x for x in boundaries(text[at : at + 30], 0, 10)] for at in range(0, 120, 20)]
    tails = [[at + x for x in boundaries(text[at : at + 30], 20, 30)] for at in range(0, 120, 20)]
    cuts = cut_points(text, heads, tails)
    assert cuts and set(cuts) <= set(boundaries(text, 0, len(text)))


def test_a_long_word_joins_only_the_chunks_it_touches():
    chunk, overlap = 1000, 100
    text = ("some words, 12 of them. " * 200)[:3950] + "w" * 500 + (" and it goes on  as before" * 500)
    starts = range(0, len(text), chunk)
    found = [(at, boundaries(text[at : at + chunk + overlap], 0, chunk + overlap)) for at in starts]
    cuts = cut_points(text, [[at + x for x in places if x < overlap] for at, places in found], [[at + x for x in places if x >= chunk] for at, places in found])
    assert set(cuts) <= set(boundaries(text, 0, len(text)))
    assert len(cuts) == len(starts) - 2


def test_leaks(spark):
    item = "A farmer named Anna sells 12 baskets of apples for 3 dollars each and then buys 12 more trees. How much money does Anna have left?"
    altered = item.replace("Anna", "Peter").replace("12", "45").replace("3 dollars", "7 euros")
    broken = item.replace("12 more", "13 more").replace("Anna have", "Peter have")
    clean = "The museum opens at nine and closes at five, and visitors named Maria pay 12 euros for a ticket to all of its halls every day."
    docs = frame(spark, [f"Some introduction. {item} The end.", altered, broken, clean, None, "", "short quiz"])
    bench = spark.createDataFrame([(1, item, 0), (2, "Short quiz!", 0), (3, None, 0), (4, "", 0), (1, item, 1)], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r.altered for r in templates.find_leaks(docs, bench).collect()}
    assert got == {(0, 1): False, (1, 1): True, (6, 2): False}


def test_leaks_among_similar_sentences(spark):
    """Made-up items that repeat their own template, hold a series, or follow a sentence like them."""
    repeating = "Anna has 3 red apples and 4 green pears. Ben has 5 red apples and 6 green pears. How many apples do they have together?"
    series = "Find the next number in the series 2 3 5 7 11 13 17 19 23 29 31 and explain the rule."
    train = "A train leaves at 9 and travels 60 miles in 2 hours. How far does it travel in 5 hours at that speed?"
    before = "Another train leaves at 7 and travels 45 miles in 3 hours. "
    longer = train.replace("How far does", "How far then does")
    docs = frame(spark, [repeating, series, before + train, before + longer, repeating.replace("3 red", "8 red") + " " + repeating])
    bench = spark.createDataFrame([(1, repeating), (2, series), (3, train)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.altered for r in templates.find_leaks(docs, bench).collect()}
    assert got == {(0, 1): False, (1, 2): False, (2, 3): False, (3, 3): False, (4, 1): False}


def test_leaks_whatever_stands_between_words(spark):
    capital = "What is the capital of France?"
    long = "A boat from Lyon carries 40 crates of salt to Paris in 3 days, and Marie unloads half of them before noon. How many crates are left?"
    series = "Continue the series 0 1 4 9 16 25 36 49 64 81"
    numbers = " ".join(map(str, range(20000)))
    docs = [
        capital.replace("of France", "of\nFrance"), capital.replace("of France", 'of  "France"'), long.replace(" crates", "\ncrates").replace(", and", ",\n\nand"),
        f"Quiz: {long.replace('40', '70')}", series, numbers, "0 1 4 9 16 25 36 49 64 81 100", " ".join(["Marie Paris 3 Lyon 40"] * 50),
    ]
    bench = spark.createDataFrame([(1, capital), (2, long), (3, series)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.altered for r in templates.find_leaks(frame(spark, docs), bench).collect()}
    assert {pair for pair in got if pair != (6, 3)} == {(0, 1), (1, 1), (2, 2), (3, 2), (4, 3)}
    assert [got[0, 1], got[1, 1], got[2, 2], got[3, 2]] == [False, False, False, True]


def test_short_leaks_after_any_text(spark):
    item = "What is the capital of France?"
    docs = frame(spark, [f"Question: {item}", f"Quiz. {item}", item, f"Then 5 {item}", "Question: What is the capital of Spain?", "Question: What is the colour of France?"])
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: r.altered for r in templates.find_leaks(docs, bench).collect()}
    assert got == {0: False, 1: False, 2: False, 3: False, 4: True}


def test_language_on_held_out_text(spark):
    rng = random.Random(3)
    parts = {"one": ["the", "ing", "wh", "er"], "two": ["sch", "ung", "ein", "ü"], "three": ["eau", "é", "qu", "ou"]}
    make = lambda kind: " ".join("".join(rng.choice(parts[kind]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(4, 120)))
    rows = [(i, make(kind), kind) for i, kind in enumerate(list(parts) * 120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.learn_languages(docs.where("doc_id % 3 <> doc_id div 3 % 3"))
    tests = docs.where("doc_id % 3 = doc_id div 3 % 3")
    found = language.detect_language(tests, network).join(tests, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.detect_language(frame(spark, [None, "", "12 34 !"]), network).collect()}
    assert odd == {0: ("und", 0.0), 1: ("und", 0.0), 2: ("und", 0.0)}
    assert language.learn_languages(docs.where("false")) is None
    assert {r.lang_pred for r in language.detect_language(frame(spark, ["text"]), None).collect()} == {"und"}


@pytest.mark.parametrize(
    ("operator", "rows"),
    [
        (near_dups.near_duplicates, 3), (repeats.remove_repeats, 3), (line_dups.drop_repeated_lines, 3), (quality_rules.judge_quality, 3),
        (lambda docs: bpe.encode(docs, {bytes([b]): b for b in range(256)}), 3), (lambda docs: language.detect_language(docs, None), 3),
        (lambda docs: templates.find_leaks(docs, docs.selectExpr("doc_id AS item_id", "text")), 1),
    ],
)
def test_empty_tables_and_repeated_rows(spark, operator, rows):
    assert operator(frame(spark, ["a"]).where("false")).count() == 0
    twice = frame(spark, ["Every good story has a beginning and an end, says the teacher."])
    missing = spark.createDataFrame([(None, "Nobody knows where this one came from or where it went.", "", "", "")], SCHEMA)
    assert operator(twice.union(twice).union(missing)).count() == rows
