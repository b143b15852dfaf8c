"""Column names shared across jobs.

A person has hospital stays ("stays"), a stay has unit stays, and a unit stay has diagnoses.
"""

PERSON_ID_COL = "uniquepid"
STAY_ID_COL = "patienthealthsystemstayid"
UNIT_STAY_ID_COL = "patientunitstayid"
DIAGNOSIS_ID_COL = "diagnosisid"
HOSPITAL_ID_COL = "hospitalid"

RAW_CODE_COL = "icd9code"
PRIORITY_COL = "diagnosispriority"
DIAGNOSIS_TEXT_COL = "diagnosisstring"

ADMIT_TIME_COL = "hospitaladmittime"
DISCHARGE_TIME_COL = "hospitaldischargetime"
UNIT_ADMIT_TIME_COL = "unitadmittime"
CHARTED_TIME_COL = "chartedtime"
LOADED_TIME_COL = "loadedtime"

CODE_COL = "code"
INDICATOR_COL = "indicatorname"
FLAG_MASK_COL = "flag_mask"
INDICATOR_MASK_COL = "indicator_mask"
