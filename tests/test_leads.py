"""Lead date and name parts, sheet alignment, stacking and the full refresh of the master table."""

import pytest
from pyspark.sql import functions as F

from strata.plans import leads


def _parts(spark, rows):
    df = spark.createDataFrame(rows, "SubmittedOn string, Nombre string")
    return [tuple(r) for r in leads.lead_name_split(leads.lead_date_parts(df))
            .select("date", "month", "year", "first_name", "surnames").collect()]


def test_slash_dash_and_unparsable_dates_and_name_splits(spark):
    # Names and dates are made up for the test.
    got = _parts(spark, [("7/4/2020 13:05:00", "Ana Ruiz Soto"), ("2020-08-09T10:00:00-05:00", "Luis"),
                         ("ayer", None), ("07/1/99", " Eva"), ("/3/2020", "Li Na"), ("12/2020", "X")])
    assert got == [
        ("7/4/2020", "7", "2020", "Ana", "Ruiz Soto"),
        ("2020-08-09", "8", "2020", "Luis", "Luis"),
        (None, None, None, None, None),
        ("07/1/99", "7", "99", "", "Eva"),
        (None, None, None, "Li", "Na"),
        ("12/2020", "12", None, "X", "X"),
    ]


def _write_csv(path, text):
    import os
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_consolidation_aligns_headers_and_refreshes_in_full(spark, scratch):
    # Sheets, names and the manifest are made up for the test.
    a = _write_csv(f"{scratch}/a", "Nombre,SubmittedOn,Email,Otro\nAna Ruiz,7/4/2020 13:05,a@x.org,z\n")
    b = _write_csv(f"{scratch}/b", "Telefono,,SubmittedOn,Nombre\n555,junk,2021-02-03T01:00:00,Luis\n555,junk,2021-02-03T01:00:00,Luis\n")
    # Its path ends in the path of no other sheet and has a blank, an accent and a plus sign.
    c = _write_csv(f"{scratch}/más + leads/a", 'Nombre,SubmittedOn,Email\n"Juan ""El Jefe"" Perez",1/2/2022,"two\nlines"\n') + "/part-0.csv"
    manifest = _write_csv(f"{scratch}/m", f"position,campaign,location\n2,Sur,{b}\n1,Norte,{a}\n3,,\n4,Este,{c}\n")
    target = ["Fecha", "Mes", "Anio", "Campana", "Nombre", "Apellidos", "SubmittedOn", "Email", "Telefono"]
    out = f"{scratch}/master"
    for _ in range(2):
        master = leads.consolidate_leads(spark, f"{manifest}/part-0.csv", target, out)
        rows = sorted(tuple(r) for r in master.collect())
        assert rows == [
            ("1/2/2022", "1", "2022", "Este", "Juan", '"El Jefe" Perez', "1/2/2022", "two\nlines", ""),
            ("2021-02-03", "2", "2021", "Sur", "Luis", "Luis", "2021-02-03T01:00:00", "", "555"),
            ("2021-02-03", "2", "2021", "Sur", "Luis", "Luis", "2021-02-03T01:00:00", "", "555"),
            ("7/4/2020", "7", "2020", "Norte", "Ana", "Ruiz", "7/4/2020 13:05", "a@x.org", ""),
        ]


def test_duplicate_headers_are_rejected_before_writing(spark, scratch):
    bad = _write_csv(f"{scratch}/bad", "Nombre,Nombre,SubmittedOn\nA,B,1/1/2020\n")
    with pytest.raises(ValueError):
        leads.read_sheet(spark, bad, leads.read_header(spark, bad))


def test_stacking_keeps_repeats_and_fills_gaps(spark):
    one = spark.createDataFrame([("a", "1"), ("a", "1")], "Nombre string, Email string")
    two = spark.createDataFrame([("b", "x")], "Nombre string, Telefono string")
    got = leads.stack_sources([("N", one), ("S", two)]).orderBy("Nombre").collect()
    assert [tuple(r) for r in got] == [("a", "1", "N", ""), ("a", "1", "N", ""), ("b", "", "S", "x")]
    assert leads.stack_sources([("N", one), ("S", two)]).where(F.col("Email").isNull()).count() == 0


def test_long_names_stay_whole(spark):
    # The name is made up for the test.
    long = "x" * 3000
    assert _parts(spark, [("ayer", f"Ana {long}"), ("ayer", long)]) == [(None, None, None, "Ana", long), (None, None, None, long, long)]
