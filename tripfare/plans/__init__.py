"""Runnable jobs ``job(spark, data_dir)`` over a folder of trip tables.

``analysis`` (cleaning, audits, reports), ``models`` (features, fits,
metrics, pricing), ``retrain`` (the daily retrain and its steps) and
``feed`` (export, publish, decode and price the trip feed).  Where a job's
result can be stated in SQL, a ``JOB_SQL`` statement beside it does so.
"""
