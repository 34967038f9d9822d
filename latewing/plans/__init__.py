"""End-to-end jobs over a folder of input tables.

Each public function takes a session and the folder holding the input
tables (``flight_records``, ``flight_records_legacy``, ``airports``,
``stations``, ``station_days``, ``itineraries``, ``forecast_payloads``,
``prediction_log``) and returns a DataFrame; jobs that persist results also
write them below the session's shared checkpoint folder.
"""
