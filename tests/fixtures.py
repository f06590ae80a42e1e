"""Builders for small hand-made clinical tables (all rows are invented).

Each case is one patient with one admission and, unless stated, an adult
with code K850 (ICD-10) and one 72-hour ICU stay starting at T0. Times are
given in hours from T0."""

from __future__ import annotations

from datetime import datetime, timedelta

from wardflow.sources.schemas import SCHEMAS

T0 = datetime(2150, 1, 1, 0, 0, 0)


def at(hours: float) -> datetime:
    return T0 + timedelta(hours=hours)


class Builder:
    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}
        self._lab = 0

    def patient(self, sid, age=60, gender="M", year=2150):
        self.rows["patients"].append((sid, gender, age, year, None))

    def admission(self, sid, hadm, race="WHITE", insurance="Medicare", adm_type="EMERGENCY"):
        self.rows["admissions"].append((hadm, sid, at(-1), at(200), adm_type, insurance, race, None))

    def stay(self, sid, hadm, stay, start=0.0, hours=72.0):
        out = None if hours is None else at(start + hours)
        self.rows["icustays"].append((stay, sid, hadm, "MICU", "MICU", at(start), out,
                                      None if hours is None else hours / 24))

    def dx(self, sid, hadm, code, version, seq=None):
        seq = seq or (len(self.rows["diagnoses_icd"]) + 1)
        self.rows["diagnoses_icd"].append((sid, hadm, seq, code, version))

    def lab(self, sid, item, hours, value, hadm=None):
        self._lab += 1
        self.rows["labevents"].append((self._lab, sid, hadm, self._lab, item, at(hours), at(hours),
                                       None if value is None else str(value), value, "mg/dL",
                                       None, None, None, "ROUTINE", None))

    def chart(self, sid, hadm, stay, item, hours, value):
        self.rows["chartevents"].append((sid, hadm, stay, 1, at(hours), at(hours), item,
                                         str(value), value, None, 0))

    def output(self, sid, hadm, stay, hours, value):
        self.rows["outputevents"].append((sid, hadm, stay, 1, at(hours), at(hours), 226559, value, "ml"))

    def weight(self, sid, hadm, stay, hours, kg):
        self.rows["weightevents"].append((sid, hadm, stay, 1, at(hours), at(hours), "Daily", kg))

    def standard(self, sid, age=60, code="K850", version=10, hours=72.0):
        """A patient with one admission (hadm = sid * 10) and one stay (sid * 100)."""
        self.patient(sid, age=age)
        self.admission(sid, sid * 10)
        self.dx(sid, sid * 10, code, version)
        self.stay(sid, sid * 10, sid * 100, hours=hours)

    def frames(self, spark):
        return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in self.rows.items()}
