"""Runnable jobs: each takes (spark, tables_dir, ...) and returns a DataFrame.

* ``generation``: sheet lines and workbooks of one run or a whole term,
  rendering, export, sheet counts of typed requests.
* ``scheduling``: the run calendar, timetable matching, slot choice, the
  manifest of expected sheets, rosters, banners, paths, timetable anomalies.
* ``collection``: returned files, statuses, extraction to bronze, new ids and
  load times, teacher return rates, the run log.
* ``refresh``: silver and gold refresh of touched runs, upsert, one half-day
  end to end.
* ``attendance``: facts, rates, alerts, breakdowns, term and weekly reports,
  corrections, delays, sketches.
* ``quality``: required values, keys, references and session values.
* ``loading``: typed scans, layer bootstrap, insert-if-absent loads of students.
* ``labels`` and ``requests``: printed labels and validation of typed requests.
* ``risk``: the absence-risk model.

Where a job's result is exact, a DuckDB statement of it sits beside the job as
a ``*_SQL`` constant, used by the tests.
"""
