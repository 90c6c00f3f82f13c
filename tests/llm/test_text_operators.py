"""The text operators against brute force and on odd rows. All texts are made up for the tests."""

import os
import random
import re
import sys
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanbook.llm import decontamination, packing, pii, quality, similarity, substrings, tokens, toxicity, urls
from loanbook.llm.html import main_text
from loanbook.llm.jobs import tokenizer_file
from loanbook.llm.text import word_hashes
from loanbook.llm.tokens import BytePairEncoder, token_count

SCHEMA = "doc_id long, text string, source string"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, a passage many share, repeated rows, nulls, empty and long texts."""
    base, passage = prose(1, 200), prose(2, 60)
    rows = [(i, base, "a") for i in range(5)]
    rows += [(10 + i, base.replace(" ", f" x{i} ", 3), "a") for i in range(8)]
    rows += [(30 + i, f"{prose(i + 10, 80)} {passage} {prose(i + 90, 80)}", "b") for i in range(8)]
    rows += [(50, None, "a"), (51, "", None), (52, " \t\n", "b"), (53, "one", "b"), (54, prose(7, 30_000), "b"), (None, base, None)]
    return spark.createDataFrame(rows + [(30, rows[13][1], "b")], SCHEMA)


def test_token_ids_equal_the_library():
    library, own = Tokenizer.from_file(tokenizer_file()), BytePairEncoder(tokenizer_file())
    texts = ["", "  a  b \n\n", "aaaa" * 50, "x<|endoftext|> y", "it's 12² 漢字 \x85\xa0z\x1c", prose(3, 500)]
    letters = random.Random(5)
    texts += ["".join(letters.choices("ab'sl \n\t\xa0é漢1²<|>", k=20)) for _ in range(2_000)]
    expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts)] == expected


def test_new_words_are_encoded_together():
    words = ["".join(letters) for letters in product("abcdefghijklmnopqrstuvwxyz", repeat=3)]
    own, calls = BytePairEncoder(tokenizer_file()), []
    assert list(own.encode(["", ""])) == [b"", b""]
    sys.setprofile(lambda frame, event, what: calls.append(event))
    try:
        list(own.encode([" ".join(words)]))
    finally:
        sys.setprofile(None)
    assert sum(event in ("call", "c_call") for event in calls) < 2 * len(words)


def test_token_count_of_null_and_empty(spark, documents):
    counts = documents.select("doc_id", token_count(F.col("text"), tokenizer_file()).alias("n")).where("doc_id IN (50, 51, 53)")
    assert {r.doc_id: r.n for r in counts.collect()} == {50: 0, 51: 0, 53: 1}


def test_packing_is_gapless_and_near_the_bound(spark, documents):
    pieces = packing.token_pieces(documents, tokenizer_file(), capacity=256)
    packed = packing.pack(spark, pieces, capacity=256).collect()
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(packed) == pieces.count()
    assert len(by_sequence) <= 1.1 * sum(r.length for r in packed) / 256 + 1
    whole = packing.sequences(packing.pack(spark, pieces, capacity=256)).select(F.octet_length("ids").alias("n")).collect()
    assert sorted(r.n // 4 for r in whole) == sorted(sum(x[1] for x in parts) for parts in by_sequence.values())


def test_packing_of_an_empty_table(spark, documents):
    assert packing.pack(spark, packing.token_pieces(documents.limit(0), tokenizer_file())).count() == 0


def test_personal_data_spans_and_masks(spark):
    rows = [
        (1, "é a.b@x.org, 10.0.0.256 10.0.0.255", None),
        (2, "4111 1111 1111 1111 4111 1111 1111 1112x GB82 WEST 1234 5698 7654 32", None),
        (3, "my ssn 123-45-6789", None),
        (4, "no 123-45-6789", None),
        (5, None, None),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data] for r in pii.find_personal_data(table).collect()}
    assert found[1] == [("email", 2, 11), ("ip", 24, 34)]
    assert [k for k, *_ in found[2]] == ["iban"]  # the two cards are one run of 32 digits
    assert found[3] == [("national_id", 7, 18)] and found[4] == [] and found[5] == []
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(table).collect()}
    assert masked[1] == "é [email], 10.0.0.256 [ip]" and masked[5] is None


def test_bank_accounts_before_other_words(spark):
    accounts = ["ES9121000418450200051332", "ES91 2100 0418 4502 0005 1332", "BE68539007547034", "AT611904300234573201", "GB82WEST12345698765432"]
    rows = [(i, f"{account}{after}", None) for i, (account, after) in enumerate((a, b) for a in accounts for b in (" Gracias", " BIC", " 12 x", "", ". A"))]
    table = spark.createDataFrame(rows, SCHEMA)  # account numbers of public examples
    found = {r.doc_id: [s.value for s in r.personal_data if s.kind == "iban"] for r in pii.find_personal_data(table).collect()}
    assert found == {i: [accounts[i // 5]] for i in range(len(rows))}
    assert {r.text for r in pii.mask_personal_data(table).collect()} == {f"[iban]{x}" for x in (" Gracias", " BIC", " 12 x", "", ". A")}


def test_context_reaches_over_earlier_matches(spark):
    rows = [(1, "SSN 123-45-6789, 987-65-4321", None), (2, f"ssn {'x' * 30} 123-45-6789, 987-65-4321", None)]  # made-up numbers
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: [s.start for s in r.personal_data] for r in pii.find_personal_data(table).collect()}
    assert found == {1: [4, 17], 2: [35]}
    assert {r.doc_id: r.text for r in pii.mask_personal_data(table).collect()}[1] == "SSN [national_id], [national_id]"


def test_running_totals_of_long_lists(spark):
    lengths = spark.range(1).select(F.expr("transform(sequence(1, 2500), x -> bigint(x))").alias("n"))
    totals = lengths.select(pii.running_total(F.col("n")).alias("t")).first().t
    assert totals == np.cumsum(range(1, 2501)).tolist()


@pytest.mark.parametrize("width, percent", [(5, 80), (4, 85)])
def test_near_duplicates_equal_brute_force(spark, documents, width, percent):
    sets = {}
    for r in documents.where("doc_id IS NOT NULL").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    component[i] = min(component[i], component[j])
    got = similarity.near_duplicates(spark, documents, width, percent).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), component[i]) for i in sets}


def test_repeated_passages_equal_brute_force(spark, documents):
    rows = sorted({(r.doc_id, r.text or "") for r in documents.where("doc_id IS NOT NULL").collect()})
    seen, expected = set(), {}
    for doc_id, text in rows:
        words, gone = text.split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected[doc_id] = " ".join(w for i, w in enumerate(words) if i not in gone)
    left = substrings.without_repeats(spark, documents.where("doc_id IS NOT NULL")).collect()
    assert {r.doc_id: r.text for r in left} == expected


def test_hashing_words_holds_little_memory():
    texts = [" ".join(f"word{i}x{k}" for k in range(8_000)) for i in range(40)]
    tracemalloc.start()
    try:
        for _ in word_hashes(texts):
            pass
        assert tracemalloc.get_traced_memory()[1] < 12_000_000
    finally:
        tracemalloc.stop()


def test_long_texts_reach_python_in_short_batches(spark):
    session = spark.newSession()  # with settings of its own
    texts = session.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))
    decontamination.with_leaks(session, texts, session.createDataFrame([(1, "three other words")], "item_id long, text string"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 15_000_000 and max(found) < 5_000_000


def test_quality_statistics_and_recurring_lines(spark):
    footer = "all rights of this page are reserved by the owner " * 6
    rows = [(i, f"{prose(i, 60)}\n{footer}", "a") for i in range(6)] + [(9, f"{prose(9, 20)}\n{footer}", "a")]
    rows += [(20, "a b c a b c d", "a"), (21, None, "a"), (22, "x\nx\n\n# x", None)]
    judged = quality.judge_quality(spark, spark.createDataFrame(rows, SCHEMA), line_limit=4)
    out = {r.doc_id: r for r in judged.collect()}
    assert out[20].n_repeat_words == 6 and out[22].n_dup_lines == 1 and out[22].n_symbols == 1
    assert out[0].n_words_left == 60 and len(out[0].boilerplate) == 1
    assert out[9].n_words_left == 20 and not out[9].kept and not out[21].kept


def test_recurring_lines_depend_on_their_share_of_a_host(spark):
    rows = [(i, prose(i, 60) + ("\nread more on this page" if i % 4 == 0 else "\nseldom" if i % 20 == 1 else ""), "a") for i in range(240)]
    for n in (60, 240):
        judged = quality.judge_quality(spark, spark.createDataFrame(rows[:n], SCHEMA)).collect()
        assert {r.doc_id for r in judged if r.boilerplate} == set(range(0, n, 4))


def test_listed_and_mined_url_rules(spark):
    pages = [(i, f"https://good{i % 7}.net/news/{i}") for i in range(60)] + [(100 + i, f"http://x{i}.pills.com/buy/{i}") for i in range(20)]
    pages += [(200, None), (201, "no address"), (202, "https://new.pills.com/buy/3?q"), (203, "HTTP://a.Good1.net/en/1#x")]
    table = spark.createDataFrame(pages, "page_id long, url string")
    labels = spark.createDataFrame([(i, i >= 100) for i, _ in pages if i < 200], "page_id long, bad boolean")
    listed = (urls.ListedRule("allow", "net/"), urls.ListedRule("block", "good1.net/en/"))
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(table, labels, listed).collect()}
    assert out[202] == ("new.pills.com", "/buy/3", None, "block")
    assert out[203] == ("a.good1.net", "/en/1", "good1.net/en/", "block")
    assert out[200] == out[201] == ("", "", None, "allow") and out[0][2:] == ("net/", "allow")


def test_labels_that_do_not_depend_on_the_url_give_no_rule(spark):
    draw = random.Random(11)
    for n in (30, 300, 3000):
        rows = [([f"host:h{draw.randrange(12)}", f"path:p{draw.randrange(12)}", f"path:q{draw.randrange(40)}"], draw.random() < 0.3) for _ in range(n)]
        assert urls.mine_rules(spark.createDataFrame(rows, "tokens array<string>, bad boolean")).isEmpty()


def test_main_text_skips_everything_around_the_article():
    page = """<header><h1>Site</h1></header><nav><li>Menu</nav><div class="cookie-notice">We use, cookies</div>
    <div><div class="text"><h2>T &eacute;</h2><p>First, with<br>a wo<b>r</b>d, and more, of it.<p>Second, too.</div>
    <div id="comments"><p>Nice, article, thanks, a lot, really, wow</div></div><form>Search</form><footer>f</footer>"""
    assert main_text(page) == "T é First, with a word, and more, of it. Second, too."
    assert main_text("") == main_text("<!-- x") == "" and main_text("<p>a<p>b") == "a b"


def test_main_text_survives_misleading_classes():
    first, second = (f"<p>{prose(i, 40)}, {prose(i + 1, 40)}.</p>" for i in (60, 62))
    text = re.sub("<.*?>", " ", first + second).split()
    side = '<div class="sidebar"><p>Other, things, to, read</p></div>'
    talk = f'<div id="comments"><p>{prose(64, 300)}</p></div>'
    for page in (
        f'<div class="site has-sidebar"><div class="text">{first}{second}</div>{side}</div>',
        f'<div class="elementor-widget"><div>{first}{second}</div></div>{side}',
        f'<div><div class="widget"><div>{first}</div></div><div class="widget"><div>{second}</div></div></div>{side}',
        f'<div class="post comments-open"><div>{first}{second}</div>{talk}</div>',
        f'<div class="has-sidebar"><div>{first}{second}</div>{talk}{side}</div>',
    ):
        assert main_text(page).split() == text


def test_benchmark_items_are_found_with_edits(spark):
    item = prose(40, 40)
    edited = item.split()
    edited[10], edited[25] = "changed", "words"
    rows = [(1, f"{prose(41, 100)} {item}", None), (2, f"{prose(42, 50)} {' '.join(edited)} end", None), (3, prose(43, 300), None), (4, None, None)]
    benchmark = spark.createDataFrame([(7, item), (8, "ab"), (9, None)], "item_id long, text string")
    found = decontamination.with_leaks(spark, spark.createDataFrame(rows, SCHEMA), benchmark)
    leaks = {r.doc_id: [(x.item_id, round(x.score, 2)) for x in r.leaks] for r in found.collect()}
    assert leaks[1] == [(7, 1.0)] and leaks[3] == leaks[4] == []
    assert leaks[2][0][0] == 7 and 0.8 < leaks[2][0][1] < 1


def test_much_edited_copies_are_found_beside_verbatim_ones(spark):
    item = prose(44, 40)
    edited = " ".join("changed" if i % 5 == 4 else w for i, w in enumerate(item.split()))
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    for others in ([], [item], [item, f"{prose(45, 30)} {item}"]):
        rows = [(i, text, None) for i, text in enumerate([f"{prose(46, 90)} {edited} {prose(47, 90)}", *others])]
        found = decontamination.with_leaks(spark, spark.createDataFrame(rows, SCHEMA), benchmark).collect()
        assert {r.doc_id: [x.item_id for x in r.leaks] for r in found} == {i: [7] for i in range(len(rows))}


def test_edited_copies_found_as_by_aligning_every_pair(spark):
    """Words are changed, left out or added at random or at every k-th word; copies of regular edits are all found."""
    draw = random.Random(12)
    items = [prose(900 + i, 40).split() for i in range(30)]

    def edited(words, how, hit):
        kept = {"change": lambda w: ["changed"], "drop": lambda w: [], "add": lambda w: [w, "added"]}
        return " ".join(x for i, w in enumerate(words) for x in (kept[how](w) if hit(i) else [w]))

    texts, regular = [], set()
    for k, words in enumerate(items):
        for how in ("change", "drop", "add"):
            for every in (3, 4) if how != "add" else (2, 3):
                regular.add((len(texts), k))
                texts.append(edited(words, how, lambda i, every=every: i % every == every - 1))
            texts.append(edited(words, how, lambda i: draw.random() < 0.3))
    rows = [(i, f"{prose(i, 30)} {text} {prose(i + 1, 30)}", None) for i, text in enumerate(texts)]
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")
    leaks = decontamination.with_leaks(spark, spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    found = {(r.doc_id, x.item_id) for r in leaks for x in r.leaks}

    numbers: dict[str, int] = {}
    coded = [np.array([numbers.setdefault(w, len(numbers)) for w in words]) for words in items]
    true = set()
    for i, text, _ in rows:
        passage = np.array([numbers.setdefault(w, len(numbers)) for w in text.split()])
        true |= {(i, k) for k, item in enumerate(coded) if decontamination.align(item, passage)[0] >= decontamination.LEAST_SCORE}
    assert found <= true and regular & true <= found
    assert len(true) > 200 and len(found) >= 0.97 * len(true)


def test_maximal_segments_equal_the_definition():
    draw = random.Random(3)
    for _ in range(300):
        places = sorted(draw.sample(range(40), 6))
        scores = [draw.uniform(0.1, 2) for _ in places]
        values = [-0.3] * 40
        for at, score in zip(places, scores, strict=True):
            values[at] = score

        def best(low, high):
            spans = [(sum(values[a:b]), a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
            top = max(spans, default=(0, 0, 0), key=lambda x: (round(x[0], 9), x[1] - x[2]))
            if top[0] <= 1e-9:
                return []
            return [*best(low, top[1]), top[1:], *best(top[2], high)]

        assert [(s, e) for s, e, _ in toxicity.segments(places, scores, 0.3)] == best(0, 40)


def test_toxicity_is_learned_from_labels(spark):
    rows = [(i, prose(i, 80) + (" vile rubbish fool" if i % 4 == 0 else ""), None) for i in range(200)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int")
    model = toxicity.fit(spark, table, labels)
    scored = table.select("doc_id", toxicity.score_texts(F.col("text"), model)["score"].alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored)
    nothing = toxicity.fit(spark, table, labels.limit(0))
    assert nothing.passages("vile")[0] == 0.0


def test_pipeline_keeps_columns_and_packs_everything(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, folder)
        assert out.columns == table.columns, name
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_packed_pieces_hold_the_tokens_of_their_documents(spark, documents):
    import corpus_pipeline

    rows = [r for r in documents.collect() if r.doc_id is not None]
    ids = BytePairEncoder(tokenizer_file()).encode([r.text or "" for r in rows])
    expected = sorted((r.doc_id, x + b"\0" * 4) for r, x in zip(rows, ids, strict=True) if r.doc_id != 30)
    packed = corpus_pipeline.pack_sequences(spark, documents.where("doc_id <> 30"), "")
    pieces = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert len(r.ids) == 4 * r.length and len(pieces.get(r.doc_id, b"")) == 4 * r.start
        pieces[r.doc_id] = pieces.get(r.doc_id, b"") + r.ids
    assert sorted(pieces.items()) == expected
    assert packing.sequences(packed).agg(F.sum(F.octet_length("ids"))).first()[0] == sum(len(x) for _, x in expected)


def test_near_copies_are_dropped_by_text_not_by_number_alone(spark):
    import corpus_pipeline

    copied, clean = prose(70, 100), prose(71, 100)
    rows = [(1, copied, None), (2, copied, None), (2, clean, None), (3, f"{clean} end", None), (4, None, None), (None, copied, None), (1, copied, None)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {(r.doc_id, r.text) for r in left} == {(1, copied), (2, clean), (4, None), (None, copied)} and len(left) == 4


def test_frequent_chunks_stay_remembered_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_CHARS", 40)
    own, learned = BytePairEncoder(tokenizer_file()), []
    learn = own.learn
    monkeypatch.setattr(own, "learn", lambda chunks: (learned.extend(chunks), learn(chunks)))
    for i in range(20):
        list(own.encode([f"often number{i}"]))
    assert learned.count("often") == 1 and len(own.known) < 20
