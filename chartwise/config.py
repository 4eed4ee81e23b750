"""Configuration shared by the clinical and weather jobs.

Item codes and thresholds are the defaults of the sepsis study this library
reproduces. They are taken as given and are not clinically validated: for
example 223835 is an inspired-oxygen code that the study reads as lactate.
Every job accepts replacements through its arguments.
"""

from __future__ import annotations

# Chart codes routed to the four panel vitals (current and legacy codes).
VITAL_CODES = {
    "hr": (220045, 211),
    "rr": (220210, 618),
    "spo2": (220277, 646),
    "map": (220052, 456),
}

# Ten-vital pivot of the exploration queries: output column -> chart code.
TEN_VITAL_CODES = {
    "hr": 220045,
    "abp_sys": 220050,
    "abp_dia": 220051,
    "abp_mean": 220052,
    "nbp_sys": 220179,
    "nbp_dia": 220180,
    "nbp_mean": 220181,
    "rr": 220210,
    "temp_f": 223761,
    "temp_c": 223762,
}

# Seven-vital pivot of the patient timeline; 220179 is read as temperature
# there, as in the study.
SEVEN_VITAL_CODES = {
    "heart_rate": 220045,
    "systolic_blood_pressure": 220050,
    "diastolic_blood_pressure": 220051,
    "mean_blood_pressure": 220052,
    "temperature": 220179,
    "respiratory_rate": 220210,
    "oxygen_saturation": 220277,
}

# Main-pipeline shock evidence.
VASOPRESSOR_CODES = (221906, 221289)
HYPOTENSION_CODES = (220052, 220181)
HYPOTENSION_BELOW = 65.0
LACTATE_CODES = (223835,)
LACTATE_ABOVE = 2.0

# Time-band variant shock evidence.
BAND_VASOPRESSOR_CODES = (221906, 221289, 221662, 221653)
BAND_LACTATE_CODES = (223835, 225668)

# Diagnosis codes that anchor a shock time at the admission.
SHOCK_ICD_CODES = ("R6521", "A419")

# Label text searched in the item dictionary by the keys-only variant.
VASOPRESSOR_LABEL_TEXT = "vasopressor"
LACTATE_LABEL_TEXT = "lactate"

ADULT_AGE = 18
NEW_ONSET_GRACE_HOURS = 6
MIN_STAY_HOURS = 12
LONG_STAY_HOURS = 24

# Plausible ranges (inclusive) of the hourly vitals.
VITAL_BOUNDS = {
    "hr": (30.0, 260.0),
    "rr": (5.0, 70.0),
    "spo2": (0.0, 100.0),
    "map": (10.0, 200.0),
}

# Cohort summary labels, kept in the study's Portuguese wording.
SEPSIS_CATEGORY_NONE = "Sem sepse"
SEPSIS_CATEGORY_NEW = "Sepse nova (> 6 horas)"
SEPSIS_CATEGORY_EARLY = "Sepse precoce ou pré-existente (≤ 6 horas)"
SEPSIS_CATEGORY_ERROR = "Erro de classificação"
SHOCK_STATUS_YES = "Com choque séptico"
SHOCK_STATUS_NO = "Sem choque séptico"

# Daily weather measures, in the order models and sequences use them.
WEATHER_MEASURES = (
    "temperature", "humidity", "wind_speed", "pressure", "wave_height", "wave_period",
)
SEQUENCE_LENGTH = 30
TRAIN_FRACTION = 0.8
