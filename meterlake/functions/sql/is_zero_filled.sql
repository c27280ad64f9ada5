(global_active_power = 0 AND voltage = 0
    AND sub_metering_1 = 0 AND sub_metering_2 = 0 AND sub_metering_3 = 0)
