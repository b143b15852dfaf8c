"""Column expressions for cleaning and binning stay attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import least, lit, when

from wardlens.functions.codes import is_full_match
from wardlens.functions.times import days_between

# The source data masks ages above 89 with this value.
MASKED_AGE = "> 89"
AGE_CAP = 90
MAX_BURDEN_BAND = 5


def age_years(age: Column) -> Column:
    """Parse the age as an integer, returning ``AGE_CAP`` if masked and null if invalid."""
    return when(age == MASKED_AGE, AGE_CAP).when(
        is_full_match(age, "[0-9]{1,3}"), age.try_cast("int")
    )


def died(discharge_status: Column) -> Column:
    """Return 1 for an in-hospital death, 0 for a live discharge and null if unknown."""
    return when(discharge_status == "Expired", 1).when(discharge_status == "Alive", 0)


def stay_days(admit_time: Column, discharge_time: Column) -> Column:
    """Return the length of stay in days, or null if the stay is open or discharge precedes admission."""
    return when(discharge_time >= admit_time, days_between(admit_time, discharge_time))


def age_band(years: Column) -> Column:
    """Return the lower bound of the ten-year age band."""
    return years - years % 10


def burden_band(burden: Column) -> Column:
    """Cap the comorbidity count at ``MAX_BURDEN_BAND``."""
    return least(burden, lit(MAX_BURDEN_BAND))
