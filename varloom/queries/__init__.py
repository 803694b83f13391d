"""Predefined queries over a folder of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its outputs to scratch
space; call the job in ``varloom.plans`` directly to persist them elsewhere. The ``sql`` folder contains portable SQL
equivalents of most queries.
"""
