"""Trained operators, on made-up languages, insults and notices."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quotaline.llm import language, licences, site_quality, toxicity
from quotaline.llm.pseudonyms import pseudonymised
from quotaline.llm.shrinkage import beta_prior, shrunk

KINDS = {"aa": "tha wen shor ling mer", "bb": "ouq vez eaux rill zon", "cc": "çök üst ßen ärg pfu"}


def _texts(seed, n):
    draws = random.Random(seed)
    word = lambda parts: "".join(draws.choices(parts.split(), k=draws.randint(1, 3)))
    return [(" ".join(word(parts) for _ in range(draws.randint(5, 80))), kind) for kind, parts in KINDS.items() for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    model = language.train(spark.createDataFrame(_texts(1, 80), "text string, label string"), epochs=4)
    odd = [(None, "und"), ("", "und"), ("123 !!", "und")]
    got = language.with_language(spark.createDataFrame(_texts(2, 30) + odd, "text string, want string"), model).collect()
    assert sum(r.identified.language == r.want for r in got) >= 0.97 * len(got)
    assert all(r.identified.rejected and r.identified.score == 0 for r in got if r.want == "und")
    untrained = language.train(spark.createDataFrame([], "text string, label string"))
    assert language.with_language(spark.createDataFrame(odd, "text string, want string"), untrained).where("identified.rejected").count() == 3


def test_languages_are_learnt_from_whole_texts(spark):
    """Texts that all open alike for 4000 bytes tell their language only later."""
    opening = _texts(3, 1)[0][0][:200].ljust(200) * 20
    longer = lambda rows: [(opening + (text + " ") * 40, kind) for text, kind in rows if kind != "aa"]
    model = language.train(spark.createDataFrame(longer(_texts(4, 60)), "text string, label string"), epochs=4)
    got = language.with_language(spark.createDataFrame(longer(_texts(5, 20)), "text string, want string"), model).collect()
    assert all(r.identified.language == r.want for r in got)


def test_toxic_texts_are_told_without_clean_examples(spark):
    insults = random.Random(3)
    spoilt = lambda text: text + " " + insults.choice(["grobbel", "snarfid"]) + "! " + text[:9]
    toxic = spark.createDataFrame([(spoilt(t),) for t, _ in _texts(4, 60)], "text string")
    mixture = [(spoilt(t) if i % 10 == 0 else t,) for i, (t, _) in enumerate(_texts(5, 200))]
    model = toxicity.train(toxic, spark.createDataFrame(mixture, "text string"), 0.1)
    unseen = [(t, 0) for t, _ in _texts(6, 30)] + [(spoilt(t), 1) for t, _ in _texts(7, 30)] + [(None, 0), ("", 0)]
    got = spark.createDataFrame(unseen, "text string, want int").select("want", toxicity.toxicity(model, F.col("text")).alias("p")).collect()
    assert all((r.p >= 0.5) == (r.want == 1) for r in got)


def test_one_class_and_no_texts(spark):
    docs = spark.createDataFrame([(t,) for t, _ in _texts(5, 20)], "text string")
    for toxic, mixture, prior in ((docs, docs, 1.0), (docs.limit(0), docs, 0.0), (docs, docs.limit(0), 0.5), (docs.limit(0), docs.limit(0), 0.0)):
        chance = toxicity.toxicity(toxicity.train(toxic, mixture, prior), F.col("text"))
        assert all(0 <= r.p <= 1 for r in docs.select(chance.alias("p")).collect())
    assert pseudonymised(docs.limit(0), "made-up key").count() == 0
    assert licences.licence_notices(docs.limit(0).withColumn("doc_id", F.lit(1)), licences.train(docs.limit(0))).count() == 0


def test_site_rates_are_shrunk_to_the_common_one(spark):
    """Three sites with 8, 2 and 1 of 10, 10 and 2 documents bad, worked out by hand."""
    groups = spark.createDataFrame([("a", 10, 8), ("b", 10, 2), ("c", 2, 1)], "site string, n long, hits long")
    prior = groups.select(beta_prior(groups).alias("p")).first().p
    # Rate 11/22. Squared rates by documents: 6.4 + 0.4 + 0.5 = 7.3; less 22/4 and two times 1/4 of noise: 1.3.
    # Over 22 - 204/22 documents the true rates vary by 0.10214, so the prior counts for 0.25 / 0.10214 - 1 documents.
    assert abs(prior.rate - 0.5) < 1e-12 and abs(prior.strength - (0.25 / (1.3 / (22 - 204 / 22)) - 1)) < 1e-9
    rates = groups.select("site", shrunk(F.col("hits"), F.col("n"), F.lit(0.5), F.lit(10.0)).alias("r")).collect()
    assert {r.site: round(r.r, 6) for r in rates} == {"a": 0.65, "b": 0.35, "c": 0.5}


def test_quality_combines_text_and_site(spark):
    rows = [(i, text if i % 4 else " ".join([text.split()[0]] * 60), "siteA", kind) for i, (text, kind) in enumerate(_texts(8, 80))]
    docs = spark.createDataFrame(rows + [(9999, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("label")).where("doc_id % 3 > 0")
    got = {r.doc_id: r.kept for r in site_quality.site_quality(docs, labels).collect()}
    assert len(got) == len(rows) + 1
    assert sum(got[i] == (i % 4 > 0) for i, *_ in rows) >= 0.97 * len(rows)


def test_licence_notices_are_found_and_confirmed(spark):
    prose = [t for t, _ in _texts(9, 60)]
    model = licences.train(spark.createDataFrame([(t,) for t in prose], "text string"))
    notices = {
        "Licensed under the Apache License, Version 2.0.": ["apache"],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl"],
        "All rights reserved.\nReleased under the MIT License.": ["mit", "reserved"],
        "general license of the public": [],
        "Released by the MIT Press under license from the author.": [],
    }
    rows = [(i, f"{prose[i]}\n{notice}\n{prose[i + 1]}") for i, notice in enumerate(notices)] + [(90, None), (91, ""), (92, prose[5])]
    got = {r.doc_id: r.licences for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert got == {**dict(enumerate(notices.values())), 90: [], 91: [], 92: []}


def test_a_notice_amid_prose_is_found(spark):
    prose = [t for t, _ in _texts(9, 60)]
    model = licences.train(spark.createDataFrame([(t,) for t in prose], "text string"))
    stated = [(family, t) for family, templates in licences.TEMPLATES.items() for t in templates]
    long = [" ".join(prose[i : i + 8]) for i in range(len(stated) + 1)]
    rows = [(i, f"{long[i]} {template} {long[i + 1]}") for i, (_, template) in enumerate(stated)] + [(90, " ".join(prose))]
    got = {r.doc_id: r.licences for r in licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert got == {**{i: [family] for i, (family, _) in enumerate(stated)}, 90: []}


def test_every_licence_of_a_paragraph_is_reported(spark):
    prose = [t for t, _ in _texts(9, 60)]
    model = licences.train(spark.createDataFrame([(t,) for t in prose], "text string"))
    texts = {
        "Released under the MIT License or distributed under the Apache License.": ["apache", "mit"],
        "Released under the BSD License.": ["bsd"],
        " ".join([*prose[:5], *(t for ts in licences.TEMPLATES.values() for t in (*ts, *prose[5:8]))]): sorted(licences.FAMILIES),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.licences, r.n_notices) for r in licences.licence_notices(docs, model).collect()}
    assert got == {i: (want, 1) for i, want in enumerate(texts.values())}


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    rows = [
        (1, "Card 4111 1111 1111 1111, again 4111111111111111; not a card: 4111111111111112."),
        (2, "Write to jo.doe7@mail.example.com or +1 (212) 555-0147, from 10.20.30.40 on 2024-02-29."),
        (3, "jo.doe7@mail.example.com was here; 2024-02-30 is no date"),
        (4, None), (5, ""), (6, "nothing to hide, 12345"),
        (7, "12 4111111111111111 2024 and 7 4111-1111-1111-1111-"),
    ]
    got = {r.doc_id: r for r in pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "made-up key").collect()}
    spaced, plain = re.findall(r"\d{4} \d{4} \d{4} \d{4}|\d{16}", got[1].text)[:2]
    assert spaced.replace(" ", "") == plain != "4111111111111111" and got[1].text.endswith("not a card: 4111111111111112.")
    digits = [int(c) for c in reversed(plain)]
    assert sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    assert re.fullmatch(r"Write to [a-z]{2}\.[a-z]{3}\d@mail\.example\.com or \+1 \(2\d\d\) \d{3}-\d{4}, from (\d{1,3}\.){3}\d{1,3} on \d{4}-\d\d-\d\d\.", got[2].text)
    for old in ("jo.doe7", "555-0147", "10.20.30.40", "2024-02-29"):
        assert old not in got[2].text
    assert got[3].text.split("@")[0] == got[2].text.split("@")[0].removeprefix("Write to ")
    assert got[3].text.endswith("2024-02-30 is no date")
    assert [got[i].text for i in (4, 5, 6)] == [None, "", "nothing to hide, 12345"]
    assert got[7].text == f"12 {plain} 2024 and 7 {'-'.join(plain[i : i + 4] for i in range(0, 16, 4))}-"
    assert [got[i].n_replaced for i in range(1, 8)] == [2, 4, 1, 0, 0, 0, 2]


def test_phones_and_dates_of_other_countries_get_pseudonyms(spark):
    # Made-up personal data, each with the form that its pseudonym keeps.
    forms = {
        "+1 (012) 555-0147": r"\+1 \(0\d\d\) \d{3}-\d{4}",
        "+1 (123) 555-0147": r"\+1 \(1\d\d\) \d{3}-\d{4}",
        "+33 1 23 45 67 89": r"\+33 \d( \d\d){4}",
        "+49 (0)30 1234567": r"\+49 \(0\)\d\d \d{7}",
        "+49 30 1234567": r"\+49 \d\d \d{7}",
        "+34612345678": r"\+34\d{9}",
        "1990-05-01T12:00": r"\d{4}-\d\d-\d\dT12:00",
        "1990-05-01": r"\d{4}-\d\d-\d\d",
        "01.05.1990": r"\d\d\.\d\d\.\d{4}",
        "1/5/1990": r"\d\d?/\d\d?/\d{4}",
    }
    rows = [(value, f"On {value}, 12 or so.") for value in forms] + [("31.02.1990", "On 31.02.1990, 12 or so.")]
    got = {r.value: r for r in pseudonymised(spark.createDataFrame(rows, "value string, text string"), "made-up key").collect()}
    new = {value: r.text.removeprefix("On ").removesuffix(", 12 or so.") for value, r in got.items()}
    assert new.pop("31.02.1990") == "31.02.1990"
    for value, form in forms.items():
        assert re.fullmatch(form, new[value]) and new[value] != value and got[value].n_replaced == 1
    assert new["+49 (0)30 1234567"].replace("(0)", "") == new["+49 30 1234567"]
    year, month, day = new["1990-05-01"].split("-")
    assert new["1990-05-01T12:00"] == f"{year}-{month}-{day}T12:00" and new["01.05.1990"] == f"{day}.{month}.{year}"
    assert new["1/5/1990"] == f"{int(day)}/{int(month)}/{year}"


def test_a_very_long_host_name_is_no_trouble(spark):
    # A made-up address whose host has 100,000 labels.
    text = "Write to jo.doe7@" + "a." * 100_000 + "com today"
    got = pseudonymised(spark.createDataFrame([(text,)], "text string"), "made-up key").first()
    assert got.n_replaced == 1 and len(got.text) == len(text) and "jo.doe7" not in got.text and got.text.endswith("a.com today")
