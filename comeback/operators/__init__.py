"""DataFrame-to-DataFrame transformations.

A parameter named `log` takes raw rows, as read by the sources. One named `events` takes the
output of `normalize.normalize_events`.
"""
