SELECT id_tramitacao, evento, event_kind FROM ({{labelled_activities}})
