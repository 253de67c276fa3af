"""Small hand-built customer tables used across the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from idmend.schema import CHANGE_SCHEMA, CUSTOMER_COLUMNS, CUSTOMER_SCHEMA

def customers(spark, *rows):
    """Records from dictionaries; columns that are not named are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in CUSTOMER_COLUMNS) for r in rows], CUSTOMER_SCHEMA)


def change(i, pk, day, op="U", **values):
    at = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    held = {"change_id": i, "pk": pk, "op": op, "changed_at": at, "received_at": at} | values
    return tuple(held.get(f.name) for f in CHANGE_SCHEMA.fields)


# Hand-traced cascade input, written for the company job: (pk, type, name, national_id,
# personal_code, place, no, account, bank). Columns not listed are null.
TRACED = [
    (1, 1, "α β", "20000000001", None, None, None, None, None),
    (2, 1, "αβ", "10000000002", None, None, None, None, None),
    (3, 1, " α  β", None, None, "P1", "R1", None, None),
    (4, 1, "αβ", "123456789", None, None, None, None, None),
    (5, 3, "γ", "77", None, None, None, None, None),
    (6, 1, "γ", "", None, None, None, None, None),
    (7, 3, "δ", None, "0000000007", None, None, None, None),
    (8, 3, "δ", "", "0000000008", None, None, None, None),
    (9, 3, "δ", None, "0000000007", None, None, None, None),
    (10, 1, "δ", "55", None, None, None, None, None),
    (11, 1, "ε", "0000000011", None, "P1", "R1", "A1", "B1"),
    (12, 1, "ζ", "9", None, "P1", "R1", "A1", "B1"),
    (13, 1, "η", None, None, "P1", "R1", None, None),
    (14, 1, "θ", None, None, "P1", "R1", None, None),
    (15, 2, "ι", None, None, "P2", "R2", None, None),
    (16, 1, "κ", None, None, "P2", "R2", "A1", "B1"),
    (17, None, "λ", None, None, "", "", None, None),
    (18, 1, "μ", "10000000018", None, "", "", None, None),
    (19, 1, "ν", None, None, "", "", None, None),
    (20, 1, "ξ", None, None, "P1", None, "A1", None),
    (21, 1, "Acme", None, None, "P1", "R1", None, None),
    (22, 1, "?α", "10000000022", None, None, None, "A2", "B2"),
    (23, 1, "7 Seas", None, None, None, None, "A2", "B2"),
    (24, 1, "  ", None, None, None, None, None, None),
]


def traced_rows(pipeline: str = "legal") -> list[tuple]:
    """The traced table as full customer rows, for the company or the person job.

    For the person job types 1 and 3 swap and the four key columns move to the person columns.
    """
    out = []
    for pk, ctype, name, nid, code, place, no, account, bank in TRACED:
        row = dict.fromkeys(CUSTOMER_COLUMNS)
        row.update(pk=pk, name=name, national_id=nid, personal_code=code)
        if pipeline == "legal":
            row.update(customer_type=ctype, reg_place=place, reg_no=no, legal_account=account, legal_bank=bank)
        else:
            swapped = {1: 3, 3: 1}.get(ctype, ctype) if ctype is not None else None
            row.update(customer_type=swapped, cert_place=place, cert_no=no, natural_account=account, natural_bank=bank)
        out.append(tuple(row[c] for c in CUSTOMER_COLUMNS))
    return out


def traced_frame(spark, pipeline: str = "legal"):
    return spark.createDataFrame(traced_rows(pipeline), CUSTOMER_SCHEMA)


# Expected [pk, national_id] per stage, then the unresolved pks.
TRACED_EXPECTED = {
    "compat": {
        1: [(3, "20000000001"), (4, "20000000001"), (6, "77")],
        2: [(10, "55"), (10, "55")],
        3: [(13, "0000000011"), (16, None), (19, "10000000018")],
        4: [(12, "0000000011")],
        "unresolved": [14, 20, 23],
    },
    "strict": {
        1: [(3, "20000000001"), (4, "20000000001")],
        2: [(10, "0000000007")],
        3: [(12, "0000000011"), (13, "0000000011"), (14, "0000000011")],
        4: [(16, "0000000011")],
        "unresolved": [6, 19, 20, 23],
    },
}
