"""Runnable jobs: functions of ``(spark, folder)`` over the tables in a folder.

Each job reads only the tables it needs, composes the operators and returns a
lazy DataFrame; nothing runs until the caller writes or collects it. Report
parameters (dates, search text, page) are keyword arguments whose defaults are
the standard report settings.
"""
