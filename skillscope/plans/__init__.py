"""The jobs: pipelines and reports composed from sources, functions and operators.

Each module has DataFrame-level functions (``DataFrame -> DataFrame``)
and job functions ``name_job(spark, base, params=None)`` that read the
landed tables of a lake folder ``base``, write what the job stores under a
fresh workspace of the shared lake, and return the result.
"""
