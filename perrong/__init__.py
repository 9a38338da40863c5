"""perrong: Spark jobs for real-time public-transit departure boards.

The library turns polled departure boards and departure messages into an
append-only observation log, resolves repeated observations to the current
state of every departure, and answers the board, summary, search, audit and
streaming questions a departures dashboard needs -- all as DataFrame plans
that Catalyst can optimise and that scale with the cluster.

Layout:

* ``schemas``    -- declared schemas of the tables and the departure key.
* ``sources``    -- readers for the tables, the live feed and the topic.
* ``functions``  -- column expressions (JSON decoding, display labels, text).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- ready jobs that take ``(spark, root, **params)``.
* ``streaming``  -- Structured Streaming jobs with checkpointed state.
* ``cli``        -- ``python -m perrong JOB --root FOLDER`` runs any job.
"""

__version__ = "0.1.0"
