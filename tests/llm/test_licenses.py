"""Licence wording in texts, against a regular expression for each template."""

from __future__ import annotations

import random
import re

import pytest

from blotter.llm import jobs, license_wording, licenses

SCHEMA = "doc_id long, text string, passages string, n_words string, id string"
MARKED = 'a <<beginOptional>>b <<beginOptional>>c<<endOptional>> d<<endOptional>> e <<var;original="x";words="0-2">> a <<beginOptional>>b<<endOptional>>'
AS_PATTERN = r"a (?:b (?:c )?d )?e (?:\S+ ){0,2}a (?:b )?"


def test_equals_a_regular_expression():
    rnd = random.Random(1)
    automaton = licenses.TemplateAutomaton(MARKED)
    found = 0
    for _ in range(3000):
        words = [rnd.choice("abcdex") for _ in range(12)]
        for start in range(12):
            rest = "".join(w + " " for w in words[start:])
            ends = [start + n for n in range(1, 13 - start) if re.fullmatch(AS_PATTERN, "".join(w + " " for w in words[start : start + n]))]
            assert automaton.match([w.encode() for w in words], start) == max(ends, default=None), rest
            found += bool(ends)
    assert found > 100


@pytest.mark.parametrize("markup", ["<<beginOptional>>a", "a <<endOptional>>", "<<other>>", "<<beginOptional>>a<<endOptional>>",
                                    '<<var;words="0-3">> a', ""])
def test_faulty_templates(markup):
    with pytest.raises(ValueError):
        licenses.TemplateAutomaton(markup)


def test_accepts_replaced_parts_but_no_changed_wording(spark):
    marks = lambda text, holder: re.sub("<<var.*?>>", holder, re.sub("<<(begin|end)Optional>>", "", text), flags=re.S)
    quoted = marks(license_wording.MIT, "Ann & Bob's Workshop, Ltd.")
    rows = [
        (1, f"Intro.\n{quoted.upper()} Outro", "", "", ""),
        (2, quoted.replace("free of charge", "for a fee"), "", "", ""),
        (3, re.sub(r"\(including the next paragraph\)", "", quoted).replace(" ", " \n# "), "", "", ""),
        (4, None, "", "", ""), (5, "", "", "", ""), (6, "Permission is hereby", "", "", ""), (6, "Permission is hereby", "", "", ""),
        (7, marks(license_wording.BSD_3_CLAUSE, "ACME") + marks(license_wording.ISC, "ACME") + "word " * 50_000 + "MIT License", "", "", ""),
    ]
    found = licenses.license_passages(spark.createDataFrame(rows, SCHEMA), license_wording.TEMPLATES | {"name": "MIT license"}).collect()
    names = sorted((r.doc_id, [p.template for p in r.passages]) for r in found)
    assert names == [(1, ["mit-text"]), (2, []), (3, ["mit-text"]), (4, []), (5, []), (6, []), (6, []), (7, ["bsd-3-clause", "isc", "name"])]
    by_id = {r.doc_id: r for r in found}
    assert (by_id[1].passages[0].start, by_id[1].n_covered, by_id[4].n_words) == (1, by_id[1].n_words - 2, 0)


def test_names_of_licences_in_documents(spark, tmp_path):
    texts = {
        1: "The MIT License. CC-BY-NC 4.0; mit\tlicense GNU general public license, version 3, or (at your option) any later version",
        2: "summit license, MIT licenses, the apache\xa0license, apache license", 3: None, 4: "Apache License",
    }
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in jobs.document_licenses(spark, str(tmp_path)).collect()}
    assert found[1][:6] == (23, 4, 1, 10, "cc-by,gpl,mit", "cc-by,cc-by-nc-4.0,gpl,gpl-3.0,mit")
    assert found[1][6] == pytest.approx(22 / 23)
    assert found[2] == (8, 1, 6, 6, "apache", "apache", 2 / 8)
    assert found[3] == (0, 0, None, None, "", "", 0.0)
    assert found[4] == (2, 1, 0, 0, "apache", "apache", 1.0)
