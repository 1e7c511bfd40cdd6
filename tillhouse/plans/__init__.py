"""Load plans: the batch jobs that modify a warehouse.

Jobs validate their arguments before writing. Unless documented as appending, a job is idempotent: rerunning it with
the same arguments, after a success or a failure, produces the same result.
"""
