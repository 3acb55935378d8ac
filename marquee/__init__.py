"""marquee: film-catalogue analytics on Spark.

The library answers questions about a catalogue of films, actors and the
bridge table of credits that links them many-to-many. Its headline report
counts, for every actor name, the credits in films of 90 minutes or more,
keeping names without such credits at 0.

Every transform is a lazy ``DataFrame -> DataFrame`` function built from
Spark's column expressions, so Catalyst prunes columns, pushes filters into
the scans and picks the join strategy, and the work runs on the executors.

Sub-packages:

* ``marquee.sources``   - loading tables by name or over JDBC, binding them
  to declared schemas, arrival order of file rows, bucketed storage of the
  catalogue, writing text reports.
* ``marquee.functions`` - column expressions (display names, report lines).
* ``marquee.operators`` - filters, null-safe joins, bridge joins and keyed
  aggregations, each usable on its own.
* ``marquee.plans``     - the end-to-end reports, the report job, input
  and audits.
* ``marquee.streaming`` - the report kept current over a stream of credits.
* ``marquee.jobs``      - each report as a function of a session and a folder
  of tables.
* ``python -m marquee`` - the report job and the streaming report from the
  command line.
"""

from marquee.schemas import ACTOR_SCHEMA, FILM_ACTOR_SCHEMA, FILM_SCHEMA

__all__ = ["ACTOR_SCHEMA", "FILM_ACTOR_SCHEMA", "FILM_SCHEMA"]
