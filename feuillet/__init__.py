"""Attendance analytics on Spark.

From a school's master tables (students, teachers, courses, weekly timetable,
enrolments) the package generates sign-in sheets for any range of half-day
runs, reconciles the sheets that come back, and refines their marks through
bronze, silver and gold tables into attendance facts, rates, absence alerts
and sheet return rates.  Every job is a DataFrame plan; Python runs on
executors only to encode and decode workbook files.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
