"""DataFrame -> DataFrame operators. Column names and thresholds are arguments.

* ``windows``   tumbling counts; sliding counts from pane counts, as runs or rows
* ``ranking``   top-N per window (positions, ties by key), pruned from count runs
* ``scans``     ordered per-key running aggregates and previous rows, hot keys
                split into time buckets; ``materialize`` for shared intermediates
* ``spans``     the span fold behind login bursts and temperature holds
* ``traffic``   page views, unique visitors (exact and estimated), two-phase merge
* ``ads``       the daily click cap, blacklist and province shares
* ``logins``    failure pairs, streaks, sticky pairs, bursts and their sources
* ``orders``    create-then-pay matching and order reconciliation
* ``sensors``   rising-temperature alerts and climb episodes
* ``lateness``  rows behind ascending or bounded watermarks in stored order
* ``funnels``   marketing funnel per channel, shop conversion per category
* ``alerts``    daily counts over all detectors
"""
