"""The jobs. Each public job takes ``(spark, folder)``, reads the landed tables in ``folder`` and returns a DataFrame.

Modules: ``marketing`` (the extract job and its warehouse tables), ``customers``, ``sales``, ``visits``,
``campaigns``, ``complaints``, ``profiles`` (change feed and history), ``ingest`` (raw CSV lines),
``calendar``, ``sketches`` (approximate and frequency jobs, association rules) and ``models``.
"""
