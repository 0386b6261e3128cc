-- An expression over `event_type`.
event_type IN ('page_view', 'search', 'application_start', 'application_complete', 'lease_signed')
