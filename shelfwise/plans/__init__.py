"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables accept an
``out_dir``. Jobs that can be expressed in SQL have an equivalent ``.sql`` file of the same name.
"""
