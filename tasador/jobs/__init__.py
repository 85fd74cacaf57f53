"""One runner per query: ``job(spark, location, **params) -> DataFrame``.

``location`` is the folder holding the seven tables as ``<name>.parquet``.
Parameters left out take the dashboard's opening values (see
``tasador.plans.defaults``); the runners only resolve parameters and call the
plans, so the work itself stays in the plans and operators.
"""
