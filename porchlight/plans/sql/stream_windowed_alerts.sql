-- However the points arrive, the stream must end with the alerts of the batch query.
SELECT * FROM {{windowed_alerts}}
