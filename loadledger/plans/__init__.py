"""Jobs that compose the operators and store their results in a `Database`.

A job reports its outcome in the `status` of its result. Errors that it cannot handle are raised.
"""
