"""Suggested product codes, numbering conflicts and products bought together against plain versions, on made-up rows."""

import random

import builders
import oracle
from tillflow.plans import reporting, reporting_sql


def test_suggestions_are_one_edit_away(spark, tmp_path):
    r = random.Random(1)
    known = {"".join(r.choice("ab1") for _ in range(r.randint(1, 6))) for _ in range(60)} | {"ABC ", "ñu"}
    sold = ["".join(r.choice("aAb1") for _ in range(r.randint(0, 6))) for _ in range(300)] + ["abcd", "BC", "abc", "acb", "ÑUS", "x" * 40]
    tables = {"products": [dict(prd_code=k) for k in sorted(known)], "pos_lines": [builders.line(c, 1, 1, 0, 0, 1, 0, "10") for c in sold]}
    builders.write_tables(spark, str(tmp_path), tables)
    found = reporting.unknown_product_suggestions(spark, str(tmp_path))
    oracle.assert_same(found, oracle.duck(str(tmp_path)), reporting_sql.UNKNOWN_PRODUCT_SUGGESTIONS_SQL)
    near = {x.codigo: x.candidates for x in found.collect()}
    assert "ABC " in near["abcd"] and "ABC " in near["BC"] and "abc" not in near and near["ÑUS"] == ["ñu"] and near["x" * 40] == []


def test_conflicts_equal_comparing_all_pairs(spark, tmp_path):
    r = random.Random(2)
    rows = []
    for k in range(150):
        low, day = r.randrange(0, 4000), r.randrange(1, 28)
        rows.append(builders.serial(prefijo=r.choice(["FE01", "FE02", "fe01"])) | dict(
            resolucion=f"R{r.randrange(60)}", rango_ini=f"{low:06d}", rango_fin=str(low + r.choice([0, 1, 63, 64, 500, 9_999_999_999])),
            fecha_ini=f"2026-01-{day:02d}", fecha_fin=f"2026-0{r.choice([1, 2])}-{min(28, day + r.randrange(9)):02d}"))
    builders.write_tables(spark, str(tmp_path), {"fiscal_serials": rows + rows[:9]})
    found = reporting.numbering_authorisation_conflicts(spark, str(tmp_path))
    oracle.assert_same(found, oracle.duck(str(tmp_path)), reporting_sql.NUMBERING_AUTHORISATION_CONFLICTS_SQL)
    assert found.count() > 100
