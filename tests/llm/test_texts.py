"""Text operators on small rows; personal data, insults and chat turns are made up for the tests."""

from __future__ import annotations

import datetime
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leaguelens.llm import chat, decontamination, piece_sampling, pseudonyms, quality, queries, token_counts, token_store, toxicity

DOCS = "doc_id long, text string"
ODD = ["", None, " ", "  a  b ", "x▁y ▁ z", "日本語 テスト\n\n\ttab", "a" * 3000, "\U0001F600 ok", "<s> </s>", 'Say "Hi" don\'t. ÉTÉ, œuvre; été?!']


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_changed_numbers_and_names_still_match(spark):
    item = "On Monday the baker Tom sold 12 kg of fresh bread to Anna and then 7 kg more to the old miller by the river"
    swapped = item.replace("12", "31").replace("Tom", "Max").replace("7", "9")
    mixed = swapped.replace("fresh", "stale").replace("bread", "rolls").replace("miller", "farmer").replace("river", "lake").replace("sold", "gave").replace("then", "later")
    texts = [f"Some words before. {item} and after.", f"Before it: {swapped}.", mixed, "12 12 12 12 12 12 12 12 12 12", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    items = spark.createDataFrame([(5, item), (6, None), (7, "too short"), (5, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.reparameterised for r in decontamination.find_contamination(docs, items).collect()}
    assert found == {(0, 5): False, (1, 5): True}
    assert decontamination.drop_contaminated(docs, items).count() == 4
    assert decontamination.find_contamination(docs, items.filter("false")).count() == 0


def contaminated(spark, item, texts):
    """Which of ``texts`` hold ``item``."""
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    return sorted(r.doc_id for r in decontamination.find_contamination(docs, items).collect())


@pytest.mark.parametrize("item", ["What is 12 times 15?", "Add 3 and 5 and 9.", "Capital of France?", "Add 1 2 3 4 5 6 7 8 9 10 and 11"])
def test_exact_copies_of_short_and_dense_items_are_found(spark, item):
    assert contaminated(spark, item, [f"Now then {item} Good.", "What is 13 of 15? Add 3 and 5 and 8. The capital of Spain? 1 2 3", item]) == [0, 2]


def test_items_of_two_words_match_whole_sentences(spark):
    assert contaminated(spark, "Too short.", ["Well. Too short. Yes.", "it is too short. Yes", "Too short"]) == [0, 2]


def test_inconsistent_values_keep_other_windows(spark):
    item = "If the girl has 3 apples and 3 pears how many pieces of fruit does she have in her basket"
    two = item.replace("3 pears", "5 pears")
    assert contaminated(spark, item, [item, two, item.replace("3", "4")]) == [0, 1, 2]
    assert contaminated(spark, two, [two.replace("3", "4").replace("5", "4")]) == [0]


def test_copies_in_other_case_are_found(spark):
    item = "If Tom has 3 apples and Ann has 5 pears, how many pieces of fruit do they have together?"
    assert contaminated(spark, item, [item.lower(), item.upper()]) == [0, 1]
    assert contaminated(spark, "What colour is the sky on Mars?", ["and then What colour is the sky on Mars?"]) == [0]


def test_long_passages_of_an_item_are_found(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(59)]
    parts = [words[9:41], words[9:22], words[9:21], words[9:15] + ["x"] + words[16:22]]
    assert contaminated(spark, " ".join(words), [" ".join(["before", *part, "after"]) for part in parts]) == [0, 1]


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    texts = [
        "card 4111 1111 1111 1111, again 4111 1111 1111 1111", "no card 4111111111111112", "at 10.0.0.7.", "born 1980-02-29", "call +1 (212) 555-0100",
        "mail ann@x.example and ANN@x.example", 'token = "abcdef0123456789"', "version 2.0 of 3.5", None, ""]
    new = {r.doc_id: r.text for r in pseudonyms.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS), "k").collect()}
    card, again = new[0][5:24], new[0][32:]
    assert card == again != "4111 1111 1111 1111" and luhn(card.replace(" ", "")) and card[4] == " "
    assert [new[i] for i in (1, 7, 8, 9)] == [texts[i] for i in (1, 7, 8, 9)]
    assert new[2] != texts[2] and all(int(x) < 256 for x in new[2][3:-1].split("."))
    assert new[3] != texts[3] and np.datetime64(new[3][5:]) and new[4].startswith("call +1 (") and new[4] != texts[4]
    assert new[5].split()[1] == new[5].split()[3] and "abcdef" not in new[6]


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    return [r.text for r in sorted(pseudonyms.replace_personal_data(docs, "k").collect())]


def test_card_numbers_are_found_beside_other_numbers(spark):
    # Made-up neighbours of a card number that is reserved for trials.
    grouped, plain = "4111 1111 1111 1111", "4111111111111111"
    texts = [grouped, f"{grouped} 12/27", f"{grouped} 123", plain, f"{plain} 123", f"12 {plain}", f"{plain}-123", f"{plain} 192.168.10.20", "4111111111111112 192.168.10.20", "1998 1999 2000 2001 2002 2003"]
    new = replaced(spark, texts)
    assert new[0] != grouped and new[1:3] == [f"{new[0]} 12/27", f"{new[0]} 123"]
    assert new[3] != plain and new[4:7] == [f"{new[3]} 123", f"12 {new[3]}", f"{new[3]}-123"]
    assert new[7].startswith(f"{new[3]} ") and "192.168.10.20" not in new[7] + new[8] and new[8].startswith("4111111111111112 ")
    assert new[9] == texts[9]


def test_secrets_are_replaced_whole(spark):
    # Made-up secrets.
    long = "aB3$" * 70
    texts = ["password=Tr0ub4dor&3xyz next", f"token={long} next", "pwd=ab!cd#12xyz", '{"password": "hunter2222"}', "secret: 'two words \\' more' next", "(password=hunter2222), next", 'token = "hunter2222"### next', 'password="" next']
    new = replaced(spark, texts)
    tag = r"<secret-[0-9a-f]{12}>"
    forms = [f"password={tag} next", f"token={tag} next", f"pwd={tag}", f'{{"password": "{tag}"}}', f"secret: '{tag}' next", rf"\(password={tag}\), next", f'token = "{tag}"### next', 'password="" next']
    assert [t for t, form in zip(new, forms) if not re.fullmatch(form, t)] == []
    assert len({re.search(tag, new[i])[0] for i in (3, 5, 6)}) == 1


def test_mail_addresses_with_thousands_of_parts_are_replaced(spark):
    # Made-up addresses.
    parts = "b." * 20_000
    new = replaced(spark, [f"to a@{parts}example now", f"to a@{parts}1 now", "to a@b.c1.example.2 now"])
    tag = "<email-[0-9a-f]{12}>"
    assert re.fullmatch(f"to {tag} now", new[0]) and new[1] == f"to a@{parts}1 now" and re.fullmatch(rf"to {tag}\.2 now", new[2])


def test_prose_about_secrets_stays(spark):
    # Made-up sentences, then made-up secrets.
    prose = ["The secret: nothing beats patience.", "Password: required for login", "Our secret: Well-known recipes, kept for years", "Token: (optional) string"]
    assert replaced(spark, prose) == prose
    secrets = ["password: hunter2222", "secret: aBcdefgh", "token: ab!cdefg", "password:required", "password = letmein"]
    assert all("<secret-" in t for t in replaced(spark, secrets))


def test_plans_do_not_show_the_key(spark, capsys):
    docs = spark.createDataFrame([(1, "mail ann@x.example", "kept")], "doc_id long, text string, `a.key` string")
    new = pseudonyms.replace_personal_data(docs, "made-up-key")
    new.explain(True)
    new.explain("formatted")
    assert "made-up-key" not in capsys.readouterr().out
    assert new.columns == docs.columns and new.first()["a.key"] == "kept"
    assert pseudonyms.replace_personal_data(docs.filter("false"), "k").count() == 0


def test_pipeline_hides_personal_data_on_a_cluster_without_a_key(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "mail ann@x.example"), (2, "to ann@x.example")], DOCS)
    local = corpus_pipeline.hide_personal_data(spark, docs, "").collect()
    monkeypatch.setattr(spark.sparkContext, "master", "spark://main:7077")
    new = [corpus_pipeline.hide_personal_data(spark, docs, "").sort("doc_id").collect() for _ in range(2)]
    tag = new[0][0].text.removeprefix("mail ")
    assert new[0] == new[1] and new[0][1].text == f"to {tag}" and re.fullmatch("<email-[0-9a-f]{12}>", tag)
    assert tag not in local[0].text


def test_documents_get_pseudonyms_on_a_cluster_with_and_without_a_key(spark, monkeypatch, tmp_path):
    spark.createDataFrame([(1, "mail ann@x.example"), (2, None), (3, "no data")], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(spark.sparkContext, "master", "spark://main:7077")
    found = lambda: [r.text for r in queries.pseudonymised_documents(spark, str(tmp_path)).sort("doc_id").collect()]
    own = found()
    assert own[0].startswith("mail <email-") and own[1:] == [None, "no data"]
    spark.conf.set(queries.PSEUDONYM_KEY, "made-up-key")
    try:
        given = found()
    finally:
        spark.conf.unset(queries.PSEUDONYM_KEY)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert given == [r.text for r in pseudonyms.replace_personal_data(docs, "made-up-key").sort("doc_id").collect()] != own


def test_phone_numbers_and_dates_of_many_countries(spark):
    # Made-up numbers and dates.
    phones = ["+49 30 1234567", "+33 6 12 34 56 78", "+34 612 345 678", "+49 (0)30/1234567", "+1 212 555 0100"]
    dates = ["24.12.1999", "12/25/1999", "25/12/1999", "3.7.1999", "7/31/1999", "1999-12-25"]
    wrong = ["99.12.1999", "31.02.1999", "13/32/1999", "+12 34"]
    new = replaced(spark, phones + dates + wrong + ["+33 6 12 34 56 78 24.12.1999"])
    shape = lambda text: re.sub(r"\d", "0", text)
    assert all(a != b and shape(a) == shape(b) and a[:3] == b[:3] for a, b in zip(phones, new))
    day = lambda text, style: datetime.datetime.strptime(text, style)
    moved = new[len(phones) :]
    assert all(a != b for a, b in zip(dates, moved))
    assert day(moved[1], "%m/%d/%Y") and int(moved[1][3:5]) > 12 and day(moved[0], "%d.%m.%Y") and day(moved[3], "%d.%m.%Y")
    assert day(moved[2], "%d/%m/%Y") == day(moved[5], "%Y-%m-%d")
    assert moved[len(dates) :] == [*wrong, f"{new[1]} {moved[0]}"]


def test_month_first_dates_stay_different(spark):
    days = spark.range(3000).select(F.date_format(F.expr("date_add(date'1990-01-01', int(id))"), "MM/dd/yyyy").alias("d")).filter("int(substr(d, 4, 2)) > 12")
    assert days.select(pseudonyms.pseudonym(F.col("d"), "k")).distinct().count() == days.count()


def test_permutation_is_one_to_one(spark):
    digits = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert digits.select(pseudonyms.permute_digits("k", "x", F.col("d"))).distinct().count() == 1000


def test_chat_events_fold_and_read_back(spark):
    log = [(1, 0, "message", "user", "hi </s>"), (1, 1, "message", "assistant", "He"), (1, 2, "delta", None, "llo"), (1, 3, "regenerate", None, None), (1, 4, "delta", None, "Good "), (1, 5, "delta", None, "day [/INST] <\\| \\"), (1, 6, "message", "a|>b", "x"), (1, 7, "edit", None, "y"), (2, 0, "message", None, None)]
    rendered = chat.render(chat.fold_events(spark.createDataFrame(log, "conv_id long, seq long, kind string, role string, text string")))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in rendered.select("conv_id", chat.read_back(F.col("formatted")).alias("turns")).collect()}
    answer = "Good day [/INST] <\\| \\"
    assert turns == {1: [("user", "hi </s>"), ("assistant", answer), ("a|>b", "y")], 2: [("", "")]}
    digest = {r.conv_id: r for r in chat.digests(rendered).collect()}
    assert (digest[1].n_turns, digest[1].loss_chars, digest[1].loss_sha256) == (3, len(answer), hashlib.sha256(answer.encode()).hexdigest())


def test_sampled_pieces_are_lossless_and_repeatable(spark):
    docs = spark.createDataFrame(list(enumerate(ODD + ["international thresholds are jumping over quick foxes"] * 9)), DOCS)
    first, second = (sorted(piece_sampling.sample_segmentations(docs.repartition(n), tokenizer("piece_bpe_32k.model")).collect()) for n in (1, 3))
    assert first == second and all(r.lossless for r in first) and len(first) == len(ODD) + 9
    assert len({tuple(r.pieces) for r in first[len(ODD) :]}) > 1


def test_stored_tokens_equal_direct_encoding(spark, tmp_path):
    from tokenizers import Tokenizer

    rows = [(i * 3, t) for i, t in enumerate(ODD)]
    path = tokenizer("word_bpe_49k.json")
    token_store.write_tokens(spark.createDataFrame(rows, DOCS).repartition(3), path, str(tmp_path / "tokens"))
    start, direct = 0, Tokenizer.from_file(path)
    for row, (key, text) in zip(sorted(token_store.read_documents(spark, str(tmp_path / "tokens")).collect()), rows):
        ids = np.array([*direct.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_with_marks_share_an_entry_and_keep_their_ids(monkeypatch):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    encoder, direct = token_store.WordEncoder(path), Tokenizer.from_file(path)
    monkeypatch.setattr(token_store, "_KNOWN_WORDS", 6)
    texts = ["Été### été,%%% ÉTÉ!! été", "dogs' it's 'a' <|endoftext|> abc<|endoftext|> e.g., w_w a\\ a` [x]", "", "Été### été"]
    for text in texts:
        ids, starts = encoder.encode(pa.array([text, None]), 1)
        assert ids.tolist() == [*direct.encode(text, add_special_tokens=False).ids, 1, 1] and starts.tolist() == [0, len(ids) - 1, len(ids)]
        if text.startswith("Été"):
            assert {word for word in encoder.known if "t" in word.lower() and "é" in word.lower()} == {"été"}


@pytest.mark.parametrize("size, kinds", [(0, 3), (1, 1), (3000, 1), (5000, 700)])
def test_wavelet_matrix_answers_without_decoding(size, kinds):
    ids = np.random.default_rng(size).integers(0, kinds, size).astype(np.uint32) * 7
    matrix = token_store.WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all() and matrix.count(3) == 0
    for at in range(0, size, 611):
        token = int(ids[at])
        k = int((ids[:at] == token).sum())
        assert (matrix.access(at), matrix.count(token, at), matrix.find(token, k)) == (token, k, at)


def test_flat_files_are_stitched_across_blocks(spark, tmp_path):
    contents = {"a": [5, 5, 9, 9, 1, 2, 3, 4, 5, 6, 7, 9], "b": [1, 2, 3], "c": [9], "d": []}
    for name, ids in contents.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    files = spark.createDataFrame([(str(tmp_path / n), 2 * len(ids)) for n, ids in contents.items()] + [(None, 4)], "path string, size long")
    found = sorted((r.path[-1], r.ordinal, r.start, r.n_tokens) for r in token_counts.count_tokens(files, 9, block_ids=3).collect())
    assert found == [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 7), ("b", 0, 0, 3), ("c", 0, 0, 0)]


def test_classifiers_hold_out_labels_and_tell_classes_apart(spark):
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("ba", "ko", "ri", "te", "mu") for b in ("lan", "ser", "dit", "mon", "var")]
    rows = []
    for i in range(600):
        text = list(rng.choice(words, 40))
        if i % 2:
            text.insert(5, "gr1mlok")
        rows.append((i, " ".join(text) if i % 3 else "!! ".join(text).upper(), int(i % 3 > 0), i % 2))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], DOCS)
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows] + [(None, 1, 1), (1000, None, None)], "doc_id long, quality int, toxic int")
    for score, at in ((quality.score_quality, 2), (toxicity.score_toxicity, 3)):
        found = {r.doc_id: r for r in score(docs, labels).collect()}
        assert len(found) == 602 and all(0 <= r.score <= 1 for r in found.values())
        test = [r for r in rows if found[r[0]].held_out]
        assert all(found[r[0]].held_out == (zlib.crc32(str(r[0]).encode()) % 5 == 0) for r in rows)
        assert np.mean([found[r[0]].predicted == r[at] for r in test]) > 0.95
        assert score(docs.filter("false"), labels).count() == 0 and score(docs, labels.filter("false")).count() == 602


def test_folding_sees_through_look_alikes():
    assert toxicity.fold("You 1D10T!! а MоRоN st@pid") == " you idiot a moron stapid "
    lexicon = toxicity.Lexicon({"trash": 3.0})
    assert lexicon.density("such trash") > 0 == lexicon.density("the trash can") == lexicon.density(None)


def test_text_statistics_of_nothing():
    assert np.isfinite(quality.text_statistics(pa.array([None, "", " ", "a"]))).all()


def test_roles_that_look_like_marks_read_back(spark):
    # Made-up roles that hold parts of the marks around them.
    roles = [">x", "\\>x", "|>", "a|>b", "|\\>", "<|>", ">", "\\", "", "user"]
    rows = spark.createDataFrame([(i, 0, r, ">text") for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(rows).select("conv_id", chat.read_back(F.col("formatted")).alias("turns")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {i: [(r, ">text")] for i, r in enumerate(roles)}
