"""End-to-end plans: each reads the tables in a folder and returns one result.

Every plan takes ``(spark, data_dir)`` plus its own parameters, reads the
trip, zone and storage tables it needs, and composes operators. Plans that
load the warehouse write under the session's shared lake folder.
"""
