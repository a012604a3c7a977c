"""callscope: a Spark engine for support-call transcript analytics.

The library turns telephony extracts into analysed calls in four stages,
each a DataFrame operator that can be rerun safely:

* import   - join utterances to queue-call records, clean, validate, stage
* assemble - fold each call's utterances into one ordered, labelled transcript
* analyse  - send transcripts to a chat model and parse six answers per call
* report   - join answers to call, analyst and team under display headers

Column functions live in ``callscope.functions``, DataFrame operators in
``callscope.operators``, readers and writers in ``callscope.sources``,
multi-stage jobs in ``callscope.plans`` and the continuous import in
``callscope.streaming``.
"""

__version__ = "0.1.0"
