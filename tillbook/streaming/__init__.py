"""Streaming jobs that incrementally update tables as event files arrive.

Events can arrive weeks late and must not be dropped, so no job uses a watermark. Spark's state
store holds only small report aggregates. State that grows with users or purchases is stored in
partitioned tables, and each micro-batch reads and writes only the affected date partitions.

Each job builder returns a ``StreamJob``. Run it with ``runner.drain`` or
``runner.start_continuous``; restarting the same job resumes from its checkpoint.
"""
