import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from loglens.llm import decontamination, license_scan, line_rules, pii
from tests.llm.docs import WORDS, documents, near_copies, prose

#: Made up: none of this is anybody's data.
PRIVATE = {
    1: "mail a@b.c_d@e.fr now é 1.2.3.4.5.6.7.8 and 999.1.1.1",
    2: "card 4111 1111 1111 1111, not 4111 1111 1111 1112, call +1 (702) 555-0742 or +49 30 1234567.",
    3: "GB82 WEST 1234 5698 7654 32 and ssn 123-45-6789 but part 123-45-6789" + " " * 60,
    4: "1" * 30_000 + " " + "1 2 " * 5_000,
    5: None,
    6: "",
}
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind: str, text: str) -> bool:
    digits = [int(x) for x in text if x in "0123456789"][::-1]
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(digits)) % 10 == 0
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_matches_the_plain_patterns(spark):
    got = {r["doc_id"]: r for r in pii.personal_data_report(documents(spark, PRIVATE)).collect()}
    for k, text in PRIVATE.items():
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, x in PATTERNS.items() for m in re.finditer(x, text or "") if _holds(kind, m[0])]
        assert got[k]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [got[k][f"n_{kind}"] for kind in PATTERNS] == [sum(x.startswith(kind) for x in spans) for kind in PATTERNS]
    assert "iban:0:27" in got[3]["spans"] and "ssn:" in got[3]["spans"]


def test_masking_leaves_the_rest_of_a_text(spark):
    got = {r["doc_id"]: r for r in pii.mask_personal_data(documents(spark, PRIVATE)).collect()}
    assert got[2]["text"] == "card <card>, not 4111 1111 1111 1112, call <phone> or <phone>."
    assert got[2]["n_chars"] == len(got[2]["text"])
    assert got[4]["text"] == PRIVATE[4] and got[5]["text"] is None


def test_leaking_rows_go_by_id_and_text(spark):
    item, other = " ".join(prose(70, 30)), " ".join(prose(71, 60))
    rows = [(None, f"{other} {item}"), (None, other), (3, item), (3, other), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("leaked_row", F.lit(1)).withColumn("leaked_id", F.lit(1))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = decontamination.drop_leaks(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in left.collect()) == sorted((str(a), str(b)) for a, b in (rows[1], *rows[3:]))
    assert decontamination.drop_leaks(docs.limit(0), benchmark).count() == 0


def test_keys_count_where_the_words_around_them_say_so(spark):
    # Made up: these keys open nothing.
    key = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    texts = {1: f'token = "{key}" the', 2: f"commit {key} of the day", 3: "AKIA" + "A1" * 8 + ".", 4: f"secret x{key}"}
    docs = documents(spark, texts).drop("n_chars").withColumn("pii_email", F.lit("own")).withColumn("spans", F.lit(3))
    got = {r["doc_id"]: r for r in pii.mask_personal_data(docs).collect()}
    assert {k: r["text"] for k, r in got.items()} == {1: 'token = "<key>" the', 2: texts[2], 3: "<key>.", 4: texts[4]}
    assert {(r["pii_email"], r["spans"]) for r in got.values()} == {("own", 3)}
    assert got[1].asDict().keys() == set(docs.columns)


def test_accounts_end_where_their_country_says(spark):
    # Made up from the published examples of account numbers: none is anybody's.
    accounts = ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    texts = {k: f"é {x} BIC GKCCBEBB" for k, x in enumerate(accounts)} | {10 + k: f"{x} 2024-01-02" for k, x in enumerate(accounts)}
    texts |= {20: " ".join(accounts), 21: f"AT12 3456 {accounts[0]} 1234", 22: "BE68 5390 0754 7035 BIC", 23: accounts[0] + "BIC"}
    got = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(documents(spark, texts)).collect()}
    want = {k: "é <iban> BIC GKCCBEBB" for k in range(5)} | {10 + k: "<iban> 2024-01-02" for k in range(5)}
    assert got == want | {20: " ".join(["<iban>"] * 5), 21: "AT12 3456 <iban> 1234", 22: texts[22], 23: texts[23]}


def test_leaks_are_found_when_three_quarters_are_left(spark):
    items = {k: prose(1000 + k, 30 + k, 5000) for k in range(8)}
    texts = {k: " ".join(prose(k, 100, 5000) + items[k] + prose(k + 50, 50, 5000)) for k in range(4)}
    edited = list(items[4])
    edited[32] = "changed"
    texts |= {4: " ".join(edited).upper(), 5: " ".join(items[5][:12]), 6: None, 7: ""}
    benchmark = spark.createDataFrame([*((k, " ".join(x)) for k, x in items.items()), (9, None), (10, "")], "item_id long, text string")
    got = decontamination.leak_report(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["start_word"]) for r in got} == {(0, 0, 100), (1, 1, 100), (2, 2, 100), (3, 3, 100), (4, 4, 0)}
    assert decontamination.leak_report(documents(spark, texts), benchmark.limit(0)).count() == 0
    assert {r["doc_id"] for r in decontamination.drop_leaks(documents(spark, texts), benchmark).collect()} == {5, 6, 7}


def test_licences_by_phrase_and_passage(spark):
    passage = license_scan.TEMPLATES[3][1]
    texts = {1: "x MIT-License, cc by cc  by!", 2: "Word " + passage.title() + " end", 3: " ".join(passage.split()[:6]), 4: None, 5: "gnu general public", 6: "apache"}
    got = {r["doc_id"]: tuple(r)[1:7] for r in license_scan.scan_licences(documents(spark, texts)).collect()}
    assert got[1] == (7, 3, 1, 5, "cc-by,mit", "cc-by,mit")
    assert got[2][1:] == (0, None, None, "", "mit")
    assert {got[k][5] for k in (3, 4, 5, 6)} == {""}


def test_any_part_of_a_licence_gives_its_label(spark):
    texts = {
        "mit": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND",
        "bsd": "ARE DISCLAIMED. IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS",
        "apache": "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above",
        "lgpl": license_scan.TEMPLATES[-1][1],
        "gpl": " ".join(text for label, text in license_scan.TEMPLATES if label == "gpl").replace("gnu", "GNU"),
    }
    got = {r["doc_id"]: r["labels"] for r in license_scan.scan_licences(documents(spark, dict(enumerate(texts.values())))).collect()}
    assert [got[k] for k in range(len(texts))] == list(texts)


def test_licence_passages_count_every_template_word_once(spark):
    notice = license_scan.TEMPLATES[3][1]
    texts = {1: " ".join(["fitness for a particular purpose"] * 3), 2: f"one two {notice} three {license_scan.TEMPLATES[5][1]}"}
    got = {r["doc_id"]: r for r in license_scan.scan_licences(documents(spark, texts)).collect()}
    assert (got[1]["labels"], got[1]["passages"]) == ("", "") and got[1]["score"] < 0.5
    end = 2 + len(notice.split())
    assert got[2]["labels"] == "cc-by,mit"
    spans = [x.split(":") for x in got[2]["passages"].split(",")]
    assert [(name.split("-")[0], int(a), int(b)) for name, a, b in spans] == [("mit", 2, end), ("cc", end + 1, end + 14)]


def test_line_rules_match_plain_counts(spark):
    texts = near_copies() | {300: "a b\n a b\na b\n\n\n", 301: "# <>|\r\n" * 40, 302: "a b c d e f g h i a b c d e f g h"}
    got = {r["doc_id"]: r for r in line_rules.judge_quality(documents(spark, texts)).collect()}
    for k, text in texts.items():
        text = text or ""
        words, lines = WORDS.findall(text), Counter(x for x in text.split("\n") if WORDS.search(x))
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = len({j for i, x in enumerate(windows) if times[x] > 1 for j in range(i, i + 8)})
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), repeated)
        assert tuple(got[k])[1:6] == want
        assert got[k]["base_failed"] == (len(words) < 20 or 100 * repeated > 30 * len(words))


def test_boilerplate_lines_deplete_a_document(spark):
    footer = " ".join(prose(999, 40))
    texts = {3 * k: f"{' '.join(prose(k, 30 if k else 5))}\n{footer}" for k in range(60)}
    got = {r["doc_id"]: r for r in line_rules.judge_quality(documents(spark, texts)).collect()}
    assert {r["n_removed_words"] for r in got.values()} == {40}
    assert [k for k, r in got.items() if not r["kept"]] == [0]


def test_common_lines_are_taken_out_of_the_texts(spark):
    footer = " ".join(prose(999, 40))
    own = {3 * k: " ".join(prose(k, 30)) for k in range(30)}
    texts = {k: f"{x}\n\n{footer}\n{k} é\n {footer.upper()}" if k else f"{footer}" for k, x in own.items()} | {1: footer, 2: None, 4: ""}
    got = {r["doc_id"]: r for r in line_rules.remove_common_lines(documents(spark, texts)).collect()}
    # "12 é" and "15 é" are the same line but for their digits.
    want = {k: f"{x}\n" if k > 9 else f"{x}\n\n{k} é" for k, x in own.items()} | {0: "", 1: footer, 2: None, 4: ""}
    assert {k: r["text"] for k, r in got.items()} == want
    assert {k: r["n_chars"] for k, r in got.items()} == {k: len(x or "") for k, x in want.items()}


def test_boilerplate_is_found_in_a_host_of_any_size(spark):
    # Lines count as equal when only their digits differ, so these words have none.
    letters = str.maketrans("0123456789", "abcdefghij")
    line = lambda seed: " ".join(prose(seed, 40)).translate(letters)
    ends = {3 * k: line(999) for k in range(21)} | {3 * k: line(998) for k in range(21, 41)}
    texts = {3 * k: f"{' '.join(line(k).split()[:10])}\n{ends.get(3 * k, line(10_000 + k))}" for k in range(6000)}
    got = line_rules.judge_quality(documents(spark, texts)).filter("n_removed_words > 0").collect()
    assert {(r["doc_id"], r["n_removed_words"], r["kept"]) for r in got} == {(3 * k, 40, False) for k in range(21)}


def test_clashing_columns_are_left_alone(spark):
    docs = documents(spark, {1: "a@b.cd", 2: "x"}).withColumns({"row": F.lit(1), "spans": F.lit("s"), "score": F.lit(2)})
    assert pii.mask_personal_data(docs).columns == docs.columns
    assert line_rules.judge_quality(docs).count() == 2
