SELECT * FROM build_trips_analytics
