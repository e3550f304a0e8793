"""Clinical codes and name constants shared across tables."""

# Risk tiers, lowest first. The position of a tier is its class index.
RISK_CLASSES = ("Low", "Medium", "High")
PROBABILITY_COLUMNS = ("proba_low", "proba_medium", "proba_high")

SPLITS = ("train", "validation", "test", "production")

# OMOP concept ids for genders and visit types.
GENDERS = {8507: "Male", 8532: "Female"}
INPATIENT = 9201
OUTPATIENT = 9202
EMERGENCY = 9203
VISIT_TYPES = {INPATIENT: "Inpatient", OUTPATIENT: "Outpatient", EMERGENCY: "ER"}

# Race codes used in the enrollment file.
RACES = {
    1: "White",
    2: "Black",
    3: "Other",
    4: "Asian",
    5: "Hispanic",
    6: "Native American",
}

# Age bands, youngest first, and their inclusive upper bounds. The last band is open-ended.
AGE_BANDS = ("<65", "65-74", "75-84", "85+")
AGE_BAND_ENDS = (64, 74, 84)

# Inclusive ranges of three-digit ICD-9 categories for each chronic condition group.
CHRONIC_CODE_RANGES = {
    "diabetes": (250, 250),
    "chf": (428, 428),
    "copd": (491, 496),
    "stroke": (430, 438),
    "cancer": (140, 209),
    "renal_disease": (580, 589),
}
CHRONIC_FLAGS = tuple(CHRONIC_CODE_RANGES)

# Condition groups reported in the raw claims profile.
KEY_CHRONIC_CONDITIONS = ("diabetes", "chf", "copd", "stroke", "cancer")
