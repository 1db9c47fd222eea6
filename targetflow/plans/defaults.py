"""Default parameters of the jobs, chosen for the planning cycle 2026P12. Dates default to today."""

SNAPSHOT = "2026P12"
PREVIOUS_SNAPSHOT = "2026P11"
PILLAR = "VET"
CUSTOMER_PILLAR = "D2C"
CUSTOMER = "D2C_0000001"
FILE_LABEL = "GSV Forecast table"
CYCLE_UID = "planning_cycle"
