SELECT trip_key, route FROM placed_history WHERE len([x FOR x IN degrees IF abs(x) < 1e13]) = 4
